-- Per monitored site: open forecast calls for its coordinates and how many had a reading.
WITH calls AS (
    SELECT id, request, response FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
      AND url = 'https://airquality.example.com/v1/forecast:lookup'
),
typed AS (
    SELECT id,
           CAST(json_extract_string(request, '$.location.latitude') AS DOUBLE) AS lat,
           CAST(json_extract_string(request, '$.location.longitude') AS DOUBLE) AS lon,
           CAST(json_extract_string(request, '$.dateTime')[1:19] AS TIMESTAMP) AS request_datetime,
           EXISTS (SELECT 1 FROM (SELECT unnest(json_extract(response, '$.hourlyForecasts[*]')) AS h)
                   WHERE len(json_extract(h, '$.indexes[*]')) > 0) AS has_reading
    FROM calls
)
SELECT s.site_id, s.active,
       count(t.id) AS calls,
       count(t.id) FILTER (WHERE t.has_reading) AS with_reading,
       max(t.request_datetime) AS last_request
FROM monitored_sites s
LEFT JOIN typed t ON t.lat = s.latitude AND t.lon = s.longitude
GROUP BY s.site_id, s.active
