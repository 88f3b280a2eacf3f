-- Body stored as parsed JSON for status 200, otherwise as a plain string.
WITH calls AS (
    SELECT _id, update_at, status_code,
           CASE WHEN json_type(response) = 'VARCHAR' THEN json_extract_string(response, '$') ELSE response END AS body
    FROM call_log
)
SELECT _id, update_at, status_code,
       CASE WHEN coalesce(status_code = 200, FALSE)
            THEN CASE json_type(body) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END
            ELSE 'string' END AS stored_kind,
       CASE WHEN coalesce(status_code = 200, FALSE) THEN CAST(json(body) AS VARCHAR) ELSE body END AS stored_text
FROM calls
