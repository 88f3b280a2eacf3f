-- Flagship mart: open forecast versions with their first reading, paired by document key.
WITH calls AS (
    SELECT id, air_quality_id, request, response
    FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
      AND url = 'https://airquality.example.com/v1/forecast:lookup'
),
hours AS (
    SELECT c.id, c.air_quality_id, h.hour, h.hour_pos
    FROM calls c,
         LATERAL (SELECT unnest(json_extract(c.response, '$.hourlyForecasts[*]')) AS hour,
                         generate_subscripts(json_extract(c.response, '$.hourlyForecasts[*]'), 1) AS hour_pos) h
),
readings AS (
    SELECT h.id, h.air_quality_id, h.hour_pos, i.reading, i.index_pos
    FROM hours h,
         LATERAL (SELECT unnest(json_extract(h.hour, '$.indexes[*]')) AS reading,
                         generate_subscripts(json_extract(h.hour, '$.indexes[*]'), 1) AS index_pos) i
),
firsts AS (
    SELECT air_quality_id,
           CAST(json_extract_string(reading, '$.aqi') AS INTEGER) AS aqi,
           json_extract_string(reading, '$.code') AS code,
           json_extract_string(reading, '$.category') AS category,
           json_extract_string(reading, '$.aqiDisplay') AS aqi_display,
           json_extract_string(reading, '$.displayName') AS display_name,
           json_extract_string(reading, '$.dominantPollutant') AS dominant_pollutant,
           CAST(json_extract_string(reading, '$.color.red') AS DOUBLE) AS color_red,
           CAST(json_extract_string(reading, '$.color.blue') AS DOUBLE) AS color_blue,
           CAST(json_extract_string(reading, '$.color.green') AS DOUBLE) AS color_green,
           CAST(1 AS BIGINT) AS hourly_forecasts_row_number
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY hour_pos, index_pos) AS rn FROM readings)
    WHERE rn = 1
)
SELECT c.air_quality_id,
       CAST(json_extract_string(c.request, '$.dateTime')[1:19] AS TIMESTAMP) AS request_datetime,
       CAST(json_extract_string(c.request, '$.location.latitude') AS DOUBLE) AS location_latitude,
       CAST(json_extract_string(c.request, '$.location.longitude') AS DOUBLE) AS location_longitude,
       json_extract_string(c.response, '$.regionCode') AS region_code,
       f.aqi, f.code, f.category, f.aqi_display, f.display_name, f.dominant_pollutant,
       f.color_red, f.color_blue, f.color_green, f.hourly_forecasts_row_number
FROM calls c
LEFT JOIN firsts f USING (air_quality_id)
