-- Daily call counts per URL on a zero-filled grid, scored per URL.
WITH daily AS (SELECT url, CAST(created_at AS DATE) AS d, count(*)::DOUBLE AS n FROM call_log WHERE created_at IS NOT NULL GROUP BY ALL),
days AS (
    SELECT CAST(unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS bucket_date FROM daily
),
urls AS (SELECT DISTINCT url FROM call_log),
filled AS (SELECT u.url, bucket_date, coalesce(n, 0)::DOUBLE AS value FROM urls u CROSS JOIN days
           LEFT JOIN daily x ON x.url IS NOT DISTINCT FROM u.url AND x.d = bucket_date),
scored AS (
    SELECT *,
           CAST(count(value) OVER w AS INTEGER) AS history_n,
           avg(value) OVER w AS history_mean,
           stddev_samp(value) OVER w AS history_stddev
    FROM filled
    WINDOW w AS (PARTITION BY url ORDER BY bucket_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT url, bucket_date, value, history_n, history_mean, history_stddev, coalesce(value IS NOT NULL AND history_n >= 7 AND abs(value - history_mean) > 3 * history_stddev, FALSE) AS is_anomaly
FROM scored
