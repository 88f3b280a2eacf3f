-- Newest loaded update_at and the watermark one day behind it.
SELECT max(update_at) AS max_update_at,
       coalesce(max(update_at), TIMESTAMP '1970-01-01 00:00:00') - INTERVAL 1 DAY AS watermark
FROM air_quality_history
