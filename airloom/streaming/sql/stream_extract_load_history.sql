-- The history after loading every new call-log revision at 2026-11-30: what it held, closed where a key gained
-- a version, and the new versions, of which the latest of each key is open.
WITH newest_open AS (
    SELECT air_quality_id, update_at FROM air_quality_history
    WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY air_quality_id ORDER BY valid_from_dttm DESC, id DESC) = 1
),
revisions AS (
    SELECT * FROM call_log QUALIFY row_number() OVER (PARTITION BY _id, update_at) = 1
),
added AS (
    SELECT r.* FROM revisions r LEFT JOIN newest_open o ON o.air_quality_id = r._id
    WHERE r.update_at > o.update_at OR r._id NOT IN (SELECT air_quality_id FROM air_quality_history)
)
SELECT id, air_quality_id, created_at, request, response, status_code, update_at, url, valid_from_dttm,
    CASE WHEN valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00' AND air_quality_id IN (SELECT _id FROM added)
        THEN TIMESTAMP '2026-11-30 00:00:00' ELSE valid_to_dttm END AS valid_to_dttm
FROM air_quality_history
UNION ALL
SELECT (SELECT max(id) FROM air_quality_history) + row_number() OVER (ORDER BY update_at, _id), _id, created_at, request,
    response, status_code, update_at, url, TIMESTAMP '2026-11-30 00:00:00',
    CASE WHEN update_at = max(update_at) OVER (PARTITION BY _id) THEN TIMESTAMP '5999-01-01 00:00:00' ELSE TIMESTAMP '2026-11-30 00:00:00' END
FROM added
