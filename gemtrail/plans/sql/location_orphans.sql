-- Checkout addresses (NULL as 'Unknown') that the staged location table does not know.
WITH known AS (
  SELECT CASE WHEN ip IS NULL OR ip = '-' THEN 'Unknown' ELSE ip END AS ip FROM ip_locations
  UNION SELECT 'Unknown'
)
SELECT coalesce(ip, 'Unknown') AS ip, count(*) AS checkouts
FROM shop_events WHERE collection = 'checkout_success'
  AND coalesce(ip, 'Unknown') NOT IN (SELECT ip FROM known)
GROUP BY 1
