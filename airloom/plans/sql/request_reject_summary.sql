-- Rejected requests per day of arrival and failing-field combination.
WITH parsed AS (
    SELECT request_id, received_at,
           CASE WHEN regexp_matches(trim(lat), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(lat) AS DOUBLE) END AS lat,
           CASE WHEN regexp_matches(trim(long), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(long) AS DOUBLE) END AS long,
           date_time IS NOT NULL AS has_time,
           CASE WHEN regexp_matches(trim(date_time), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$')
                THEN TRY_CAST(regexp_extract(trim(date_time), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]', 1) || ' ' ||
                              regexp_extract(trim(date_time), '[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)', 1) AS TIMESTAMP) END AS date_time
    FROM lookup_requests
),
flagged AS (
    SELECT *, array_to_string(list_filter([CASE WHEN lat IS NULL THEN 'lat' END, CASE WHEN long IS NULL THEN 'long' END,
                           CASE WHEN has_time AND date_time IS NULL THEN 'date_time' END], lambda x: x IS NOT NULL), ',') AS failed_fields
    FROM parsed
)
SELECT CAST(received_at AS DATE) AS received_date, failed_fields, count(*) AS requests, count(DISTINCT request_id) AS distinct_requests
FROM flagged WHERE failed_fields <> ''
GROUP BY ALL
