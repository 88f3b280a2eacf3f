-- Rows more than a day behind the newest update_at taken before them, in update_at then _id order.
WITH r AS (SELECT DISTINCT _id, update_at FROM call_log),
o AS (SELECT _id, update_at, max(update_at) OVER (ORDER BY update_at, _id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen FROM r)
SELECT _id, update_at, newest_seen, (epoch_us(newest_seen) - epoch_us(update_at)) / 3.6e9 AS behind_hours
FROM o WHERE update_at < newest_seen - INTERVAL 1 DAY
