-- Forecasts against the average index observed at the same place and hour, by days ahead.
WITH calls AS (
    SELECT url, created_at, response,
           CAST(json_extract_string(request, '$.location.latitude') AS DOUBLE) AS lat,
           CAST(json_extract_string(request, '$.location.longitude') AS DOUBLE) AS lon
    FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
),
actual AS (
    SELECT lat, lon, date_trunc('hour', t) AS hour, avg(aqi) AS actual
    FROM (SELECT lat, lon, CAST(json_extract_string(response, '$.dateTime')[1:19] AS TIMESTAMP) AS t,
                 CAST(json_extract_string(response, '$.indexes[0].aqi') AS DOUBLE) AS aqi
          FROM calls WHERE url = 'https://airquality.example.com/v1/currentConditions:lookup')
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND t IS NOT NULL AND aqi IS NOT NULL
    GROUP BY ALL
),
forecasts AS (
    SELECT created_at, lat, lon, CAST(json_extract_string(hour, '$.dateTime')[1:19] AS TIMESTAMP) AS t,
           CAST(json_extract_string(hour, '$.indexes[0].aqi') AS DOUBLE) AS aqi
    FROM (SELECT created_at, lat, lon, unnest(json_extract(response, '$.hourlyForecasts[*]')) AS hour
          FROM calls WHERE url = 'https://airquality.example.com/v1/forecast:lookup')
)
SELECT CAST(date_diff('day', CAST(f.created_at AS DATE), CAST(f.t AS DATE)) AS INTEGER) AS lead_days,
       count(*) AS forecasts, count(a.actual) AS compared,
       avg(CASE WHEN a.actual IS NOT NULL THEN f.aqi END) AS mean_forecast,
       avg(a.actual) AS mean_actual, avg(abs(f.aqi - a.actual)) AS mean_abs_error
FROM forecasts f
LEFT JOIN actual a ON f.lat = a.lat AND f.lon = a.lon AND date_trunc('hour', f.t) = a.hour
WHERE f.lat IS NOT NULL AND f.lon IS NOT NULL AND f.t IS NOT NULL AND f.aqi IS NOT NULL AND f.created_at IS NOT NULL
GROUP BY 1
