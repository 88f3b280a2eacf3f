-- Calls whose duration is negative or longer than 120 seconds.
SELECT _id, created_at, update_at,
       (epoch_us(update_at) - epoch_us(created_at)) / 1e6 AS duration_seconds
FROM call_log
WHERE NOT coalesce(update_at >= created_at AND update_at <= created_at + INTERVAL 120 SECOND, TRUE)
