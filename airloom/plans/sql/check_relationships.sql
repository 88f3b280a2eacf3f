-- Requests naming a site that is not monitored.
SELECT request_id, site_id
FROM lookup_requests r
WHERE site_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM monitored_sites s WHERE s.site_id = r.site_id)
