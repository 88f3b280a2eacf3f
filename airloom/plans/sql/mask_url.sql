-- Each distinct URL with its query string removed.
SELECT url, split_part(url, '?', 1) AS masked_url, contains(url, '?') AS had_query, count(*) AS rows
FROM call_log
GROUP BY url
