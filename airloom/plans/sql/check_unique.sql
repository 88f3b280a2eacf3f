-- Document ids occurring in more than one call-log row.
SELECT _id AS value, count(*) AS n FROM call_log WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) > 1
