-- Site region codes outside the accepted list.
SELECT region_code AS value, count(*) AS n
FROM monitored_sites
WHERE region_code IS NOT NULL
  AND region_code NOT IN ('es', 'fr', 'pt', 'it', 'de', 'nl', 'pl', 'gr', 'se', 'ie')
GROUP BY region_code
