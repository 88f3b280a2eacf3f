-- Longest delay in seconds from call start to log time per day, scored.
WITH daily AS (SELECT CAST(update_at AS DATE) AS d, max((epoch_us(update_at) - epoch_us(created_at)) / 1e6) AS value
               FROM (SELECT DISTINCT * FROM call_log) WHERE update_at IS NOT NULL GROUP BY 1),
days AS (
    SELECT CAST(unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS bucket_date FROM daily
),
filled AS (SELECT bucket_date, value FROM days LEFT JOIN daily ON d = bucket_date),
scored AS (
    SELECT *,
           CAST(count(value) OVER w AS INTEGER) AS history_n,
           avg(value) OVER w AS history_mean,
           stddev_samp(value) OVER w AS history_stddev
    FROM filled
    WINDOW w AS (ORDER BY bucket_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT bucket_date, value, history_n, history_mean, history_stddev, coalesce(value IS NOT NULL AND history_n >= 7 AND abs(value - history_mean) > 3 * history_stddev, FALSE) AS is_anomaly
FROM scored
