-- Age of the newest load time at 2026-11-30 12:00 against 1-day and 2-day limits.
SELECT max_loaded_at,
       (epoch_us(TIMESTAMP '2026-11-30 12:00:00') - epoch_us(max_loaded_at)) / 3.6e9 AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN TIMESTAMP '2026-11-30 12:00:00' - max_loaded_at > INTERVAL 2 DAY THEN 'error'
            WHEN TIMESTAMP '2026-11-30 12:00:00' - max_loaded_at > INTERVAL 1 DAY THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT max(valid_from_dttm) AS max_loaded_at FROM air_quality_history)
