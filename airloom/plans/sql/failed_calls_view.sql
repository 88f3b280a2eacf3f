-- Calls that did not succeed, with the error text of string responses.
SELECT _id, split_part(url, '?', 1) AS url, status_code, created_at,
       CASE WHEN json_type(response) = 'VARCHAR' THEN json_extract_string(response, '$') END AS error_text
FROM call_log
WHERE status_code IS NULL OR status_code <> 200
