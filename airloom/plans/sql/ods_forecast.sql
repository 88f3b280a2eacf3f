-- Typed headers of the open forecast calls staged at 2026-11-30, on an empty ODS table at 01:00.
SELECT id, air_quality_id,
       CAST(replace(replace(json_extract_string(request, '$.dateTime'), 'Z', ''), 'T', ' ') AS TIMESTAMP) AS request__forecast_datetime,
       CAST(json_extract_string(request, '$.location.latitude') AS DOUBLE) AS request__location_latitude,
       CAST(json_extract_string(request, '$.location.longitude') AS DOUBLE) AS request__location_longitude,
       json_extract_string(response, '$.regionCode') AS response__region_code,
       CASE WHEN json_type(response, '$.hourlyForecasts') = 'NULL' THEN NULL
            ELSE CAST(json_extract(response, '$.hourlyForecasts') AS VARCHAR) END AS response__hourly_forecasts,
       TIMESTAMP '2026-11-30 01:00:00' AS processed_dttm,
       TIMESTAMP '2026-11-30 00:00:00' AS processed_src_dttm
FROM air_quality_history
WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
  AND url = 'https://airquality.example.com/v1/forecast:lookup'
