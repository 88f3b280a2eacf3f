-- Open versions as of the cutoff, updated by the versions opened since.
WITH before AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY air_quality_id ORDER BY valid_from_dttm DESC, id DESC) AS rn
        FROM air_quality_history WHERE valid_from_dttm < TIMESTAMP '2026-11-15 00:00:00')
    WHERE rn = 1 AND valid_to_dttm >= TIMESTAMP '2026-11-15 00:00:00'
),
batch AS (
    SELECT * FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00' AND valid_from_dttm >= TIMESTAMP '2026-11-15 00:00:00'
)
SELECT id, air_quality_id, update_at, status_code FROM before t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.air_quality_id = t.air_quality_id)
UNION ALL
SELECT id, air_quality_id, update_at, status_code FROM batch
