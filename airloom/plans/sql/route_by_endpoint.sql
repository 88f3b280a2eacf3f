-- Rows and distinct documents per exact-URL route.
SELECT CASE url WHEN 'https://airquality.example.com/v1/forecast:lookup' THEN 'forecast'
                WHEN 'https://airquality.example.com/v1/currentConditions:lookup' THEN 'current'
                ELSE 'unrouted' END AS route,
       count(*) AS rows, count(DISTINCT _id) AS documents
FROM call_log
GROUP BY 1
