-- Endpoint and body values of each valid request.
WITH v AS (
    SELECT request_id, lat, long, date_time FROM (
        SELECT request_id,
               CASE WHEN regexp_matches(trim(lat), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(lat) AS DOUBLE) END AS lat,
               CASE WHEN regexp_matches(trim(long), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(long) AS DOUBLE) END AS long,
               date_time IS NOT NULL AS has_time,
               CASE WHEN regexp_matches(trim(date_time), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$')
                    THEN TRY_CAST(regexp_extract(trim(date_time), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]', 1) || ' ' ||
                                  regexp_extract(trim(date_time), '[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)', 1) AS TIMESTAMP) END AS date_time
        FROM lookup_requests)
    WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT (has_time AND date_time IS NULL)
)
SELECT request_id,
       CASE WHEN date_time IS NOT NULL THEN 'https://airquality.example.com/v1/forecast:lookup'
            ELSE 'https://airquality.example.com/v1/currentConditions:lookup' END AS url,
       lat AS latitude, long AS longitude,
       strftime(date_time, '%Y-%m-%dT%H:%M:%SZ') AS date_time_text
FROM v
