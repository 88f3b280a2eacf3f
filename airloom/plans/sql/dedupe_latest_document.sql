-- Latest revision per document key with revision and repeat counts.
SELECT _id, url, status_code, created_at, update_at, revisions, rows_ - revisions AS repeats
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY _id ORDER BY update_at DESC, response DESC, request DESC) AS rn,
           count(*) OVER (PARTITION BY _id) AS rows_,
           count(DISTINCT update_at) OVER (PARTITION BY _id) AS revisions
    FROM call_log
)
WHERE rn = 1
