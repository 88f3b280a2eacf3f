-- First reading of each open forecast call.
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
    SELECT id, air_quality_id,
           CAST(json_extract_string(reading, '$.aqi') AS INTEGER) AS forecast__indexes_aqi,
           json_extract_string(reading, '$.code') AS forecast__indexes_code,
           json_extract_string(reading, '$.category') AS forecast__indexes_category,
           json_extract_string(reading, '$.aqiDisplay') AS forecast__indexes_aqi_display,
           json_extract_string(reading, '$.displayName') AS forecast__indexes_display_name,
           json_extract_string(reading, '$.dominantPollutant') AS forecast__indexes_dominant_pollutant,
           CAST(json_extract_string(reading, '$.color.red') AS DOUBLE) AS forecast__indexes_color_red,
           CAST(json_extract_string(reading, '$.color.blue') AS DOUBLE) AS forecast__indexes_color_blue,
           CAST(json_extract_string(reading, '$.color.green') AS DOUBLE) AS forecast__indexes_color_green,
           CAST(1 AS BIGINT) AS forecast__hourly_forecasts_row_number
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY hour_pos, index_pos) AS rn FROM readings)
    WHERE rn = 1
)
SELECT * FROM firsts
