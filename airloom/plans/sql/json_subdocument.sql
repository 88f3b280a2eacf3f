-- The hourly forecast array of each object response as compact JSON text.
SELECT _id, update_at,
       CASE WHEN json_type(response, '$.hourlyForecasts') IN ('NULL') THEN NULL
            ELSE CAST(json_extract(response, '$.hourlyForecasts') AS VARCHAR) END AS hourly_forecasts,
       CASE WHEN json_type(response, '$.hourlyForecasts') = 'ARRAY' THEN CAST(json_array_length(response, '$.hourlyForecasts') AS INTEGER) END AS hours
FROM call_log
WHERE json_type(response) = 'OBJECT'
