-- One row per hourly element of each open forecast call.
WITH calls AS (
    SELECT id, air_quality_id, response FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
      AND url = 'https://airquality.example.com/v1/forecast:lookup'
)
SELECT id, air_quality_id, CAST(hour_pos - 1 AS INTEGER) AS hour_pos,
       CAST(json_extract_string(hour, '$.dateTime')[1:19] AS TIMESTAMP) AS forecast_datetime,
       CAST(CASE WHEN json_type(hour, '$.indexes') = 'ARRAY' THEN json_array_length(hour, '$.indexes') ELSE 0 END AS INTEGER) AS index_count
FROM calls c,
     LATERAL (SELECT unnest(json_extract(c.response, '$.hourlyForecasts[*]')) AS hour,
                     generate_subscripts(json_extract(c.response, '$.hourlyForecasts[*]'), 1) AS hour_pos)
