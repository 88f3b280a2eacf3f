-- Daily null rate, min, max and mean of status_code, scored per metric.
WITH daily AS (
    SELECT CAST(created_at AS DATE) AS d,
           count(*) FILTER (WHERE status_code IS NULL) / count(*)::DOUBLE AS null_rate,
           min(status_code)::DOUBLE AS min, max(status_code)::DOUBLE AS max, avg(status_code)::DOUBLE AS mean
    FROM call_log WHERE created_at IS NOT NULL GROUP BY 1),
days AS (
    SELECT CAST(unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS bucket_date FROM daily
),
metrics AS (SELECT unnest(['null_rate', 'min', 'max', 'mean']) AS metric),
filled AS (
    SELECT metric, bucket_date,
           CASE metric WHEN 'null_rate' THEN null_rate WHEN 'min' THEN min WHEN 'max' THEN max ELSE mean END AS value
    FROM metrics CROSS JOIN days LEFT JOIN daily ON d = bucket_date),
scored AS (
    SELECT *,
           CAST(count(value) OVER w AS INTEGER) AS history_n,
           avg(value) OVER w AS history_mean,
           stddev_samp(value) OVER w AS history_stddev
    FROM filled
    WINDOW w AS (PARTITION BY metric ORDER BY bucket_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT metric, bucket_date, value, history_n, history_mean, history_stddev, coalesce(value IS NOT NULL AND history_n >= 7 AND abs(value - history_mean) > 3 * history_stddev, FALSE) AS is_anomaly
FROM scored
