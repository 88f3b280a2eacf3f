-- Five oldest successful calls.
SELECT _id, url, status_code, created_at, update_at
FROM call_log
WHERE status_code = 200
ORDER BY created_at, _id, update_at
LIMIT 5
