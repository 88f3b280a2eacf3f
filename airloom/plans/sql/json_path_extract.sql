-- Text values at fixed key paths of each call's request and response.
SELECT _id, update_at,
       json_extract_string(response, '$.regionCode') AS region_code,
       json_extract_string(request, '$.location.latitude') AS latitude_text,
       json_extract_string(request, '$.dateTime') AS date_time_text,
       json_extract_string(response, '$.hourlyForecasts[0].dateTime') AS first_hour_text
FROM call_log
