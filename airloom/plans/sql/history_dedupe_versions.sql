-- Versions that differ from the previous version of their key, ending where their run of repeats ends.
WITH ordered AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1 THEN FALSE
                ELSE (lag(update_at) OVER w IS NOT DISTINCT FROM update_at)
                 AND (lag(status_code) OVER w IS NOT DISTINCT FROM status_code)
                 AND (lag(url) OVER w IS NOT DISTINCT FROM url)
                 AND (lag(request) OVER w IS NOT DISTINCT FROM request)
                 AND (lag(response) OVER w IS NOT DISTINCT FROM response) END AS redundant
    FROM air_quality_history
    WINDOW w AS (PARTITION BY air_quality_id ORDER BY valid_from_dttm, id)
),
runs AS (
    SELECT *, sum(CASE WHEN redundant THEN 0 ELSE 1 END)
                  OVER (PARTITION BY air_quality_id ORDER BY valid_from_dttm, id ROWS UNBOUNDED PRECEDING) AS run
    FROM ordered
)
SELECT id, air_quality_id, update_at, valid_from_dttm,
       last(valid_to_dttm) OVER (PARTITION BY air_quality_id, run ORDER BY valid_from_dttm, id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS valid_to_dttm
FROM runs
QUALIFY NOT redundant
