-- Event addresses the location cache lacks, with their event counts.
SELECT ip, count(*) AS events
FROM shop_events
WHERE ip IS NOT NULL AND ip NOT IN (SELECT ip FROM ip_locations WHERE ip IS NOT NULL)
GROUP BY ip
