-- Open versions of the raw history, payloads left out.
SELECT id, air_quality_id, status_code, update_at, url, valid_from_dttm
FROM air_quality_history
WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
