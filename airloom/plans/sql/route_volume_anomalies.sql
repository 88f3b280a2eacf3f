-- Daily call counts per route on a zero-filled grid, scored per route.
WITH routed AS (SELECT *, CASE url WHEN 'https://airquality.example.com/v1/forecast:lookup' THEN 'forecast' WHEN 'https://airquality.example.com/v1/currentConditions:lookup' THEN 'current' ELSE 'other' END AS route FROM call_log),
daily AS (SELECT route, CAST(created_at AS DATE) AS d, count(*)::DOUBLE AS n FROM routed WHERE created_at IS NOT NULL GROUP BY ALL),
days AS (
    SELECT CAST(unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS bucket_date FROM daily
),
urls AS (SELECT DISTINCT route FROM routed),
filled AS (SELECT u.route, bucket_date, coalesce(n, 0)::DOUBLE AS value FROM urls u CROSS JOIN days
           LEFT JOIN daily x ON x.route IS NOT DISTINCT FROM u.route AND x.d = bucket_date),
scored AS (
    SELECT *,
           CAST(count(value) OVER w AS INTEGER) AS history_n,
           avg(value) OVER w AS history_mean,
           stddev_samp(value) OVER w AS history_stddev
    FROM filled
    WINDOW w AS (PARTITION BY route ORDER BY bucket_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT route, bucket_date, value, history_n, history_mean, history_stddev, coalesce(value IS NOT NULL AND history_n >= 7 AND abs(value - history_mean) > 3 * history_stddev, FALSE) AS is_anomaly
FROM scored
