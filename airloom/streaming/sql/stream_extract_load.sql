-- Open version per key after folding every call-log document into the history (changes only).
WITH newest_open AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY air_quality_id ORDER BY valid_from_dttm DESC, id DESC) AS rn
        FROM air_quality_history WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00')
    WHERE rn = 1
),
latest_doc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_at DESC, response DESC) AS rn FROM call_log)
    WHERE rn = 1
),
changed AS (
    SELECT d._id AS air_quality_id, d.update_at, d.status_code, d.url
    FROM latest_doc d LEFT JOIN newest_open o ON o.air_quality_id = d._id
    WHERE o.air_quality_id IS NULL OR o.update_at IS NULL OR d.update_at > o.update_at
),
kept AS (
    SELECT air_quality_id, update_at, status_code, url FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
      AND air_quality_id NOT IN (SELECT air_quality_id FROM changed)
)
SELECT air_quality_id, update_at, status_code, url FROM (
    SELECT *, row_number() OVER (PARTITION BY air_quality_id ORDER BY update_at DESC NULLS LAST) AS rn
    FROM (SELECT * FROM changed UNION ALL SELECT * FROM kept))
WHERE rn = 1
