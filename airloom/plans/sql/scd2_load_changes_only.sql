-- Replay-safe load at 2026-11-30 of documents updated since 2026-11-29: only new keys or newer revisions.
WITH batch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_at DESC, response DESC) AS rn
        FROM (SELECT DISTINCT * FROM call_log) WHERE update_at >= TIMESTAMP '2026-11-29 00:00:00')
    WHERE rn = 1
),
open_max AS (
    SELECT air_quality_id, max(update_at) AS m FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00' GROUP BY air_quality_id
),
changes AS (
    SELECT b.* FROM batch b LEFT JOIN open_max o ON o.air_quality_id = b._id
    WHERE o.air_quality_id IS NULL OR o.m IS NULL OR b.update_at > o.m
)
SELECT air_quality_id, update_at, status_code, valid_from_dttm,
       CASE WHEN valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00' AND air_quality_id IN (SELECT _id FROM changes)
            THEN TIMESTAMP '2026-11-30 00:00:00' ELSE valid_to_dttm END AS valid_to_dttm
FROM air_quality_history
UNION ALL
SELECT _id, update_at, status_code, TIMESTAMP '2026-11-30 00:00:00', TIMESTAMP '5999-01-01 00:00:00' FROM changes
