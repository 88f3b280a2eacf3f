-- Load at 2026-11-30 of documents updated since 2026-11-29, closing every stored version of loaded keys.
WITH top AS (SELECT coalesce(max(id), 0) AS start_id FROM air_quality_history),
batch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_at DESC, response DESC) AS rn
        FROM call_log WHERE update_at >= TIMESTAMP '2026-11-29 00:00:00')
    WHERE rn = 1
)
SELECT id, air_quality_id, update_at, status_code, valid_from_dttm,
       CASE WHEN air_quality_id IN (SELECT _id FROM batch) THEN TIMESTAMP '2026-11-30 00:00:00' ELSE valid_to_dttm END AS valid_to_dttm
FROM air_quality_history
UNION ALL
SELECT (SELECT start_id FROM top) + row_number() OVER (ORDER BY update_at, _id, response),
       _id, update_at, status_code, TIMESTAMP '2026-11-30 00:00:00', TIMESTAMP '5999-01-01 00:00:00'
FROM batch
