-- Open versions whose URL matches no route, per URL.
SELECT url, count(*) AS versions, count(DISTINCT air_quality_id) AS documents,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM air_quality_history
WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
  AND (url IS NULL OR url NOT IN ('https://airquality.example.com/v1/forecast:lookup',
                                  'https://airquality.example.com/v1/currentConditions:lookup'))
GROUP BY url
