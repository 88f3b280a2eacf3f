-- Call-log rows without a status code.
SELECT _id, update_at FROM call_log WHERE status_code IS NULL
