-- Requests for active sites: forecasts at +1..forecast_days (3 when unset) and one current request.
WITH horizons AS (
    SELECT site_id, latitude, longitude, unnest(list_concat(range(1, coalesce(forecast_days, 3) + 1), [0])) AS h
    FROM monitored_sites WHERE active
),
timed AS (
    SELECT *, CASE WHEN h > 0 THEN TIMESTAMP '2026-11-30 12:34:56.789' + h * INTERVAL 1 DAY END AS request_time FROM horizons
)
SELECT site_id, CAST(h AS INTEGER) AS horizon_days,
       CASE WHEN h > 0 THEN 'https://airquality.example.com/v1/forecast:lookup'
            ELSE 'https://airquality.example.com/v1/currentConditions:lookup' END AS url,
       request_time,
       '{"location":{"latitude":' || CAST(latitude AS VARCHAR) || ',"longitude":' || CAST(longitude AS VARCHAR) || '}'
       || CASE WHEN h > 0 THEN ',"dateTime":"' || strftime(request_time, '%Y-%m-%dT%H:%M:%SZ') || '"' ELSE '' END || '}' AS body
FROM timed
