-- Each version ends where the next version of its key starts.
SELECT id, air_quality_id, valid_from_dttm,
       coalesce(lead(valid_from_dttm) OVER (PARTITION BY air_quality_id ORDER BY valid_from_dttm, id), valid_to_dttm) AS valid_to_dttm
FROM air_quality_history
