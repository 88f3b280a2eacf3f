-- Every index reading of every open forecast call with both array positions.
WITH calls AS (
    SELECT id, air_quality_id, response FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
      AND url = 'https://airquality.example.com/v1/forecast:lookup'
),
hours AS (
    SELECT id, air_quality_id, hour, hour_pos FROM calls c,
    LATERAL (SELECT unnest(json_extract(c.response, '$.hourlyForecasts[*]')) AS hour,
                    generate_subscripts(json_extract(c.response, '$.hourlyForecasts[*]'), 1) AS hour_pos)
)
SELECT id, air_quality_id, CAST(hour_pos - 1 AS INTEGER) AS hour_pos, CAST(index_pos - 1 AS INTEGER) AS index_pos,
       CAST(json_extract_string(hour, '$.dateTime')[1:19] AS TIMESTAMP) AS forecast_datetime,
       CAST(json_extract_string(r, '$.aqi') AS INTEGER) AS aqi,
       json_extract_string(r, '$.code') AS code,
       json_extract_string(r, '$.category') AS category,
       json_extract_string(r, '$.dominantPollutant') AS dominant_pollutant,
       CAST(json_extract_string(r, '$.color.red') AS DOUBLE) AS color_red,
       CAST(json_extract_string(r, '$.color.green') AS DOUBLE) AS color_green,
       CAST(json_extract_string(r, '$.color.blue') AS DOUBLE) AS color_blue
FROM hours h,
     LATERAL (SELECT unnest(json_extract(h.hour, '$.indexes[*]')) AS r,
                     generate_subscripts(json_extract(h.hour, '$.indexes[*]'), 1) AS index_pos)
