-- Every site at +1, +2, +3 days from 2026-11-30 06:00 and one current-conditions request.
SELECT site_id, h AS horizon, latitude AS lat, longitude AS long,
       CASE WHEN h = 0 THEN NULL ELSE TIMESTAMP '2026-11-30 06:00:00' + h * INTERVAL 1 DAY END AS date_time
FROM monitored_sites, (SELECT unnest([0, 1, 2, 3]) AS h)
