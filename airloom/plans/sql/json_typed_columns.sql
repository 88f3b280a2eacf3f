-- Forecast calls' request time, coordinates and region as typed columns.
SELECT _id, update_at,
       CAST(replace(replace(json_extract_string(request, '$.dateTime'), 'Z', ''), 'T', ' ') AS TIMESTAMP) AS forecast_datetime,
       CAST(json_extract_string(request, '$.location.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract_string(request, '$.location.longitude') AS DOUBLE) AS longitude,
       json_extract_string(response, '$.regionCode') AS region_code
FROM call_log
WHERE url = 'https://airquality.example.com/v1/forecast:lookup'
