-- Raw load at 2026-11-30: documents after the one-day watermark, latest per key, close all versions of loaded keys.
WITH wm AS (
    SELECT coalesce(max(update_at), TIMESTAMP '1970-01-01 00:00:00') - INTERVAL 1 DAY AS w,
           coalesce(max(id), 0) AS start_id
    FROM air_quality_history
),
batch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_at DESC, response DESC) AS rn
        FROM call_log WHERE update_at > (SELECT w FROM wm))
    WHERE rn = 1
),
added AS (
    SELECT (SELECT start_id FROM wm) + row_number() OVER (ORDER BY update_at, _id, response) AS id,
           _id AS air_quality_id, created_at, request, response, status_code, update_at, url,
           TIMESTAMP '2026-11-30 00:00:00' AS valid_from_dttm,
           TIMESTAMP '5999-01-01 00:00:00' AS valid_to_dttm
    FROM batch
)
SELECT id, air_quality_id, created_at, request, response, status_code, update_at, url, valid_from_dttm,
       CASE WHEN air_quality_id IN (SELECT _id FROM batch) THEN TIMESTAMP '2026-11-30 00:00:00' ELSE valid_to_dttm END AS valid_to_dttm
FROM air_quality_history
UNION ALL
SELECT * FROM added
