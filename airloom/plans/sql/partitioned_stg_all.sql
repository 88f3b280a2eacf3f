-- Staging of every open version after two runs kept by creation day: same rows as the unpartitioned staging.
WITH as_of AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY air_quality_id ORDER BY valid_from_dttm DESC, id DESC) AS rn
        FROM air_quality_history WHERE valid_from_dttm < TIMESTAMP '2026-11-15 00:00:00')
    WHERE rn = 1 AND valid_to_dttm >= TIMESTAMP '2026-11-15 00:00:00'
),
run1 AS (
    SELECT id, air_quality_id, created_at, request, response, status_code, update_at, url, valid_from_dttm,
           TIMESTAMP '5999-01-01 00:00:00' AS valid_to_dttm, TIMESTAMP '2026-11-15 00:00:00' AS processed_dttm
    FROM as_of 
),
batch AS (
    SELECT id, air_quality_id, created_at, request, response, status_code, update_at, url, valid_from_dttm,
           valid_to_dttm, TIMESTAMP '2026-11-30 00:00:00' AS processed_dttm
    FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00' 
      AND valid_from_dttm >= (SELECT max(valid_from_dttm) FROM run1)
)
SELECT * FROM run1 WHERE air_quality_id NOT IN (SELECT air_quality_id FROM batch)
UNION ALL
SELECT * FROM batch
