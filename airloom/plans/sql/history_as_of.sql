-- Version of each document open at 2026-10-15 12:00.
SELECT air_quality_id, id, update_at, status_code, valid_from_dttm
FROM (
    SELECT *, row_number() OVER (PARTITION BY air_quality_id ORDER BY valid_from_dttm DESC, id DESC) AS rn
    FROM air_quality_history
    WHERE valid_from_dttm <= TIMESTAMP '2026-10-15 12:00:00' AND TIMESTAMP '2026-10-15 12:00:00' < valid_to_dttm
)
WHERE rn = 1
