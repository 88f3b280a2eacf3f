-- Final document table: one row per distinct (_id, update_at) of complete documents.
SELECT DISTINCT _id, update_at, url, status_code
FROM call_log
WHERE _id IS NOT NULL AND url IS NOT NULL AND request IS NOT NULL AND response IS NOT NULL
  AND created_at IS NOT NULL AND update_at IS NOT NULL
