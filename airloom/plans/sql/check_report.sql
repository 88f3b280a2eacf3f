-- Failure counts and statuses of the declared raw and dimension checks.
WITH report(check_name, tag, severity, failures) AS (
    SELECT 'call_log_id_unique', 'raw', 'error', (SELECT count(*) FROM (SELECT _id FROM call_log WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) > 1))
    UNION ALL SELECT 'call_log_status_not_null', 'raw', 'warn', (SELECT count(*) FROM call_log WHERE status_code IS NULL)
    UNION ALL SELECT 'call_log_url_not_null', 'raw', 'error', (SELECT count(*) FROM call_log WHERE url IS NULL)
    UNION ALL SELECT 'sites_region_accepted', 'dim', 'warn', (SELECT count(DISTINCT region_code) FROM monitored_sites
        WHERE region_code IS NOT NULL AND region_code NOT IN ('es', 'fr', 'pt', 'it', 'de', 'nl', 'pl', 'gr', 'se', 'ie'))
)
SELECT check_name, tag, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM report
