-- One row per valid forecast request: what was asked, and the region and first reading of a successful answer.
WITH trimmed AS (
    SELECT DISTINCT request_id, received_at,
           regexp_replace(lat, '^\s+|\s+$', '', 'g') AS lat,
           regexp_replace(long, '^\s+|\s+$', '', 'g') AS long,
           date_time IS NULL AS current,
           regexp_replace(date_time, '^\s+|\s+$', '', 'g') AS t
    FROM lookup_requests
),
valid AS (
    SELECT request_id, received_at, CAST(lat AS DOUBLE) AS latitude, CAST(long AS DOUBLE) AS longitude, current,
           TRY_CAST(replace(t[1:19], 'T', ' ') AS TIMESTAMP) AS t
    FROM trimmed
    WHERE regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(long, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND (current OR (regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                       AND TRY_CAST(replace(t[1:19], 'T', ' ') AS TIMESTAMP) IS NOT NULL))
),
answered AS (
    SELECT v.*, CASE WHEN r.status_code = 200 AND r.elapsed_ms <= 60000 AND json_valid(r.body) THEN r.body END AS body
    FROM valid v LEFT JOIN recorded_responses r USING (request_id)
    WHERE NOT current
),
readings AS (
    SELECT *, json_extract(body, '$.hourlyForecasts[*].indexes[0]')[1] AS reading FROM answered
)
SELECT request_id, t AS request_datetime, latitude AS location_latitude, longitude AS location_longitude,
       json_extract_string(body, '$.regionCode') AS region_code,
       CAST(json_extract_string(reading, '$.aqi') AS INTEGER) AS aqi, json_extract_string(reading, '$.category') AS category
FROM readings
