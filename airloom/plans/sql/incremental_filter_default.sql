-- Open versions stamped at or after the newest earlier source stamp, 1900-01-01 when none.
SELECT id, air_quality_id, valid_from_dttm
FROM air_quality_history
WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
  AND valid_from_dttm >= (SELECT coalesce(max(valid_from_dttm), TIMESTAMP '1900-01-01 00:00:00') FROM air_quality_history
                          WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
                            AND valid_from_dttm < TIMESTAMP '2026-11-15 00:00:00')
