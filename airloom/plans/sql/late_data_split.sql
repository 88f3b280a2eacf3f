-- Distinct call-log rows the next load takes, and back-dated ones the lookback never loads.
WITH w AS (SELECT coalesce(max(update_at), TIMESTAMP '1970-01-01 00:00:00') - INTERVAL 1 DAY AS w FROM air_quality_history),
rows AS (SELECT DISTINCT _id, update_at FROM call_log)
SELECT _id, update_at, 'accepted' AS outcome, CAST(NULL AS DOUBLE) AS lag_hours
FROM rows WHERE update_at > (SELECT w FROM w)
UNION ALL
SELECT _id, update_at, 'too_late', (epoch_us((SELECT w FROM w)) - epoch_us(update_at)) / 3.6e9
FROM rows r
WHERE NOT coalesce(update_at > (SELECT w FROM w), FALSE)
  AND NOT EXISTS (SELECT 1 FROM air_quality_history h WHERE h.air_quality_id = r._id AND h.update_at = r.update_at)
