-- Versions before the cutoff of keys not reloaded since, plus every version since.
WITH target AS (SELECT * FROM air_quality_history WHERE valid_from_dttm < TIMESTAMP '2026-11-15 00:00:00'),
     batch AS (SELECT * FROM air_quality_history WHERE valid_from_dttm >= TIMESTAMP '2026-11-15 00:00:00')
SELECT id, air_quality_id, valid_from_dttm FROM target t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.air_quality_id = t.air_quality_id)
UNION ALL
SELECT id, air_quality_id, valid_from_dttm FROM batch
