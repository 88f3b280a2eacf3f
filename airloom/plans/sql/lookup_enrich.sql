-- Each valid request once, with its recorded answer or a timeout.
WITH trimmed AS (
    SELECT DISTINCT request_id, received_at,
           regexp_replace(lat, '^\s+|\s+$', '', 'g') AS lat,
           regexp_replace(long, '^\s+|\s+$', '', 'g') AS long,
           date_time IS NULL AS current,
           regexp_replace(date_time, '^\s+|\s+$', '', 'g') AS t
    FROM lookup_requests
),
valid AS (
    SELECT request_id, received_at, CAST(lat AS DOUBLE) AS latitude, CAST(long AS DOUBLE) AS longitude, current,
           TRY_CAST(replace(t[1:19], 'T', ' ') AS TIMESTAMP) AS t
    FROM trimmed
    WHERE regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(long, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND (current OR (regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                       AND TRY_CAST(replace(t[1:19], 'T', ' ') AS TIMESTAMP) IS NOT NULL))
),
answered AS (
    SELECT v.*, r.status_code AS status, r.body, r.elapsed_ms,
           r.request_id IS NULL OR r.elapsed_ms > 60000 AS late,
           coalesce(r.status_code = 200 AND json_valid(r.body), false) AS is_json
    FROM valid v LEFT JOIN recorded_responses r USING (request_id)
)
SELECT request_id,
       'https://airquality.example.com/v1/' || CASE WHEN current THEN 'currentConditions' ELSE 'forecast' END || ':lookup' AS url,
       latitude, longitude, strftime(t, '%Y-%m-%dT%H:%M:%SZ') AS date_time_text,
       CASE WHEN NOT late AND (status <> 200 OR is_json) THEN status END AS status_code,
       CASE WHEN NOT late AND is_json THEN 'json' ELSE 'text' END AS response_kind,
       CASE WHEN late THEN 'lookup timed out after 60 s' ELSE body END AS response_text,
       received_at AS created_at,
       received_at + to_milliseconds(CASE WHEN late THEN 60000 ELSE elapsed_ms END) AS update_at
FROM answered
