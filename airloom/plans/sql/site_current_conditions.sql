-- Latest open current-conditions reading at the coordinates of every monitored site.
WITH observations AS (
    SELECT id, CAST(json_extract_string(request, '$.location.latitude') AS DOUBLE) AS latitude,
           CAST(json_extract_string(request, '$.location.longitude') AS DOUBLE) AS longitude,
           CAST(json_extract_string(response, '$.dateTime')[1:19] AS TIMESTAMP) AS observed_at,
           json_extract_string(response, '$.regionCode') AS region_code, json_extract(response, '$.indexes[0]') AS reading
    FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
      AND url = 'https://airquality.example.com/v1/currentConditions:lookup'
      AND json_extract_string(response, '$.dateTime') IS NOT NULL AND json_array_length(response, '$.indexes') > 0
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY latitude, longitude) AS observations FROM observations
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY observed_at DESC, id DESC) = 1
)
SELECT s.site_id, s.site_name, s.active, l.observed_at, l.region_code, CAST(json_extract_string(l.reading, '$.aqi') AS INTEGER) AS aqi,
       json_extract_string(l.reading, '$.category') AS category,
       json_extract_string(l.reading, '$.dominantPollutant') AS dominant_pollutant, coalesce(l.observations, 0) AS observations
FROM monitored_sites s LEFT JOIN latest l USING (latitude, longitude)
