-- Open versions loaded at or after the newest load time of the open versions before the cutoff.
SELECT id, air_quality_id, valid_from_dttm
FROM air_quality_history
WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
  AND valid_from_dttm >= (SELECT max(valid_from_dttm) FROM air_quality_history
                          WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00'
                            AND valid_from_dttm < TIMESTAMP '2026-11-15 00:00:00')
