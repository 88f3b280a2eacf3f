-- Call-log rows updated strictly after the watermark.
SELECT _id, url, request, response, status_code, created_at, update_at
FROM call_log
WHERE update_at > TIMESTAMP '2026-11-28 00:00:00'
