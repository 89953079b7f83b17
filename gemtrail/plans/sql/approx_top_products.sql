-- The 20 most purchased products by checkout count.
SELECT product_id, count(*) AS est_checkouts FROM shop_events
WHERE collection = 'checkout_success' AND product_id IS NOT NULL
GROUP BY product_id ORDER BY est_checkouts DESC, product_id LIMIT 20
