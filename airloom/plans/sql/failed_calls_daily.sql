-- Failed calls per day, route and status with the most frequent response text.
WITH failed AS (
    SELECT DISTINCT * FROM call_log WHERE status_code IS NULL OR status_code <> 200
),
labelled AS (
    SELECT CAST(created_at AS DATE) AS call_date,
           CASE url WHEN 'https://airquality.example.com/v1/forecast:lookup' THEN 'forecast'
                    WHEN 'https://airquality.example.com/v1/currentConditions:lookup' THEN 'current'
                    ELSE 'other' END AS route,
           status_code, response
    FROM failed
),
texts AS (
    SELECT call_date, route, status_code, response, count(*) AS k
    FROM labelled GROUP BY ALL
)
SELECT call_date, route, status_code, sum(k) AS calls,
       first(response ORDER BY k DESC, response ASC) AS top_error
FROM texts
GROUP BY call_date, route, status_code
