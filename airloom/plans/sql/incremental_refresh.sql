-- Two scheduled runs (2026-11-30 and 2026-12-01); the mart after the second.
WITH first_batch AS (
    SELECT * FROM call_log
    WHERE update_at < TIMESTAMP '2026-11-30 00:00:00'
      AND update_at > (SELECT coalesce(max(update_at), TIMESTAMP '1970-01-01 00:00:00') - INTERVAL 1 DAY FROM air_quality_history)
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_at DESC, response DESC) = 1
),
history AS (
    SELECT air_quality_id, request, response, url, update_at, valid_from_dttm,
           CASE WHEN air_quality_id IN (SELECT _id FROM first_batch) THEN TIMESTAMP '2026-11-30 00:00:00' ELSE valid_to_dttm END AS valid_to_dttm
    FROM air_quality_history
    UNION ALL
    SELECT _id, request, response, url, update_at, TIMESTAMP '2026-11-30 00:00:00', TIMESTAMP '5999-01-01 00:00:00' FROM first_batch
),
second_batch AS (
    SELECT * FROM call_log
    WHERE update_at < TIMESTAMP '2026-12-01 00:00:00'
      AND update_at > (SELECT coalesce(max(update_at), TIMESTAMP '1970-01-01 00:00:00') - INTERVAL 1 DAY FROM history)
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_at DESC, response DESC) = 1
),
staged_first AS (
    SELECT air_quality_id, request, response, valid_from_dttm
    FROM history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00' AND url = 'https://airquality.example.com/v1/forecast:lookup'
),
staged_second AS (
    SELECT * FROM (
        SELECT air_quality_id, request, response, url, valid_from_dttm FROM history
        WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00' AND air_quality_id NOT IN (SELECT _id FROM second_batch)
        UNION ALL
        SELECT _id, request, response, url, TIMESTAMP '2026-12-01 00:00:00' FROM second_batch)
    WHERE url = 'https://airquality.example.com/v1/forecast:lookup'
      AND valid_from_dttm >= (SELECT coalesce(max(valid_from_dttm), TIMESTAMP '1900-01-01 00:00:00') FROM staged_first)
),
staged AS (
    SELECT *, TIMESTAMP '2026-11-30 00:00:00' AS staged_at FROM staged_first
    WHERE air_quality_id NOT IN (SELECT air_quality_id FROM staged_second)
    UNION ALL
    SELECT air_quality_id, request, response, valid_from_dttm, TIMESTAMP '2026-12-01 00:00:00' FROM staged_second
),
read AS (
    SELECT *, json_extract(response, '$.hourlyForecasts[*].indexes[0]')[1] AS reading FROM staged
)
SELECT air_quality_id,
       CAST(json_extract_string(request, '$.dateTime')[1:19] AS TIMESTAMP) AS request_datetime,
       json_extract_string(response, '$.regionCode') AS region_code,
       CAST(json_extract_string(reading, '$.aqi') AS INTEGER) AS aqi,
       json_extract_string(reading, '$.category') AS category,
       valid_from_dttm AS loaded_at, staged_at
FROM read
