-- Dense ids after the history's maximum for the distinct call-log rows, by update_at, _id, response.
SELECT (SELECT coalesce(max(id), 0) FROM air_quality_history)
       + row_number() OVER (ORDER BY update_at, _id, response) AS id,
       _id, update_at
FROM (SELECT DISTINCT * FROM call_log)
