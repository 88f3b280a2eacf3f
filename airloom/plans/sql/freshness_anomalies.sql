-- Longest gap in hours between successive distinct update times per day, scored.
WITH v AS (SELECT DISTINCT update_at AS t FROM call_log WHERE update_at IS NOT NULL),
gaps AS (SELECT t, (epoch_us(t) - epoch_us(lag(t) OVER (ORDER BY t))) / 3.6e9 AS gap FROM v),
daily AS (SELECT CAST(t AS DATE) AS d, max(gap) AS value FROM gaps WHERE gap IS NOT NULL GROUP BY 1),
alldays AS (SELECT CAST(t AS DATE) AS d FROM v),
days AS (
    SELECT CAST(unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS bucket_date FROM alldays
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
