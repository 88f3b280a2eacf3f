-- Call-log documents as raw-history rows.
SELECT _id AS air_quality_id, created_at, request, response, status_code, update_at, url FROM call_log
