-- Daily call counts scored against the up to 14 preceding calendar days.
WITH daily AS (
    SELECT CAST(created_at AS DATE) AS d, count(*)::DOUBLE AS n FROM call_log GROUP BY 1
),
days AS (
    SELECT CAST(unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS bucket_date FROM daily
),
filled AS (
    SELECT bucket_date, coalesce(n, 0)::DOUBLE AS value FROM days LEFT JOIN daily ON d = bucket_date
),
scored AS (
    SELECT bucket_date, value,
           CAST(count(value) OVER w AS INTEGER) AS history_n,
           avg(value) OVER w AS history_mean,
           stddev_samp(value) OVER w AS history_stddev
    FROM filled
    WINDOW w AS (ORDER BY bucket_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(history_n >= 7 AND abs(value - history_mean) > 3 * history_stddev, FALSE) AS is_anomaly
FROM scored
