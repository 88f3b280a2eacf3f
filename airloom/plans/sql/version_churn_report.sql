-- Versions, distinct revisions, open versions, load span and table share per document.
SELECT air_quality_id,
       count(*) AS versions,
       count(DISTINCT update_at) AS distinct_updates,
       count(*) FILTER (WHERE valid_to_dttm = TIMESTAMP '5999-01-01 00:00:00') AS open_versions,
       min(valid_from_dttm) AS first_loaded,
       max(valid_from_dttm) AS last_loaded,
       count(*) / (SELECT count(*) FROM air_quality_history)::DOUBLE AS share
FROM air_quality_history
GROUP BY air_quality_id
