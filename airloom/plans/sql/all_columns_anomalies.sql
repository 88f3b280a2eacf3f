-- Daily profile of every lookup-request column, scored per column and metric.
WITH daily AS (
    SELECT CAST(received_at AS DATE) AS d,
           count(*) FILTER (WHERE request_id IS NULL) / count(*)::DOUBLE AS request_id__null_rate,
           min(request_id::DOUBLE) AS request_id__min,
           max(request_id::DOUBLE) AS request_id__max,
           avg(request_id::DOUBLE) AS request_id__mean,
           count(*) FILTER (WHERE site_id IS NULL) / count(*)::DOUBLE AS site_id__null_rate,
           min(site_id::DOUBLE) AS site_id__min,
           max(site_id::DOUBLE) AS site_id__max,
           avg(site_id::DOUBLE) AS site_id__mean,
           count(*) FILTER (WHERE lat IS NULL) / count(*)::DOUBLE AS lat__null_rate,
           min(length(lat)::DOUBLE) AS lat__min,
           max(length(lat)::DOUBLE) AS lat__max,
           avg(length(lat)::DOUBLE) AS lat__mean,
           count(*) FILTER (WHERE long IS NULL) / count(*)::DOUBLE AS long__null_rate,
           min(length(long)::DOUBLE) AS long__min,
           max(length(long)::DOUBLE) AS long__max,
           avg(length(long)::DOUBLE) AS long__mean,
           count(*) FILTER (WHERE date_time IS NULL) / count(*)::DOUBLE AS date_time__null_rate,
           min(length(date_time)::DOUBLE) AS date_time__min,
           max(length(date_time)::DOUBLE) AS date_time__max,
           avg(length(date_time)::DOUBLE) AS date_time__mean
    FROM lookup_requests WHERE received_at IS NOT NULL GROUP BY 1),
days AS (
    SELECT CAST(unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS bucket_date FROM daily
),
series AS (SELECT DISTINCT column_name, metric FROM (VALUES ('request_id', 'null_rate'), ('request_id', 'min'), ('request_id', 'max'), ('request_id', 'mean'), ('site_id', 'null_rate'), ('site_id', 'min'), ('site_id', 'max'), ('site_id', 'mean'), ('lat', 'null_rate'), ('lat', 'min'), ('lat', 'max'), ('lat', 'mean'), ('long', 'null_rate'), ('long', 'min'), ('long', 'max'), ('long', 'mean'), ('date_time', 'null_rate'), ('date_time', 'min'), ('date_time', 'max'), ('date_time', 'mean')) AS s(column_name, metric)),
long_daily AS (
    SELECT d, v.column_name, v.metric, v.value FROM daily, LATERAL (VALUES
        ('request_id', 'null_rate', request_id__null_rate),
        ('request_id', 'min', request_id__min),
        ('request_id', 'max', request_id__max),
        ('request_id', 'mean', request_id__mean),
        ('site_id', 'null_rate', site_id__null_rate),
        ('site_id', 'min', site_id__min),
        ('site_id', 'max', site_id__max),
        ('site_id', 'mean', site_id__mean),
        ('lat', 'null_rate', lat__null_rate),
        ('lat', 'min', lat__min),
        ('lat', 'max', lat__max),
        ('lat', 'mean', lat__mean),
        ('long', 'null_rate', long__null_rate),
        ('long', 'min', long__min),
        ('long', 'max', long__max),
        ('long', 'mean', long__mean),
        ('date_time', 'null_rate', date_time__null_rate),
        ('date_time', 'min', date_time__min),
        ('date_time', 'max', date_time__max),
        ('date_time', 'mean', date_time__mean)
    ) AS v(column_name, metric, value)),
filled AS (SELECT s.column_name, s.metric, bucket_date, value FROM series s CROSS JOIN days
           LEFT JOIN long_daily l ON l.column_name = s.column_name AND l.metric = s.metric AND l.d = bucket_date),
scored AS (
    SELECT *,
           CAST(count(value) OVER w AS INTEGER) AS history_n,
           avg(value) OVER w AS history_mean,
           stddev_samp(value) OVER w AS history_stddev
    FROM filled
    WINDOW w AS (PARTITION BY column_name, metric ORDER BY bucket_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT column_name, metric, bucket_date, value, history_n, history_mean, history_stddev, coalesce(value IS NOT NULL AND history_n >= 7 AND abs(value - history_mean) > 3 * history_stddev, FALSE) AS is_anomaly
FROM scored
