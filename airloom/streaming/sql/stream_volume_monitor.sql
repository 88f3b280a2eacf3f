-- Final hourly counts per route and outcome.
SELECT date_trunc('hour', created_at) AS window_start,
       CASE url WHEN 'https://airquality.example.com/v1/forecast:lookup' THEN 'forecast'
                WHEN 'https://airquality.example.com/v1/currentConditions:lookup' THEN 'current' ELSE 'other' END AS route,
       CASE WHEN status_code IS NULL THEN 'timeout' WHEN status_code = 200 THEN 'ok' ELSE 'failed' END AS outcome,
       count(*) AS calls
FROM call_log WHERE created_at IS NOT NULL
GROUP BY ALL
