-- Daily loads from 2026-09-01 to 2026-12-01 replayed: versions per key and its latest version's times.
WITH days AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-09-01 00:00:00', TIMESTAMP '2026-12-01 00:00:00', INTERVAL 1 DAY)) AS d
),
marks AS (
    -- Before a load the history holds everything older than the previous load's time.
    SELECT d,
           CASE WHEN d = TIMESTAMP '2026-09-01 00:00:00' THEN TIMESTAMP '1969-12-31 00:00:00'
                ELSE coalesce((SELECT max(update_at) FROM call_log WHERE update_at < d - INTERVAL 1 DAY),
                              TIMESTAMP '1970-01-01 00:00:00') - INTERVAL 1 DAY END AS w
    FROM days
),
seen AS (
    SELECT c._id, c.update_at, c.response, m.d
    FROM call_log c JOIN marks m ON c.update_at > m.w AND c.update_at < m.d
),
versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id, d ORDER BY update_at DESC, response DESC) AS rn FROM seen)
    WHERE rn = 1
)
SELECT _id AS air_quality_id, count(*) AS versions, arg_max(update_at, d) AS update_at, max(d) AS valid_from_dttm
FROM versions
GROUP BY _id
