-- Checkouts with no product id but a non-empty cart.
SELECT _id AS event_id, CAST(len(cart_products) AS INTEGER) AS cart_items,
       list_transform(cart_products, lambda i: coalesce(TRY_CAST(CASE WHEN regexp_matches(i.product_id, '^[0-9]+$') THEN i.product_id
         ELSE nullif(regexp_extract(i.product_id, '^\{\s*"\$number(Int|Long)"\s*:\s*"([0-9]+)"\s*\}$', 2), '') END AS BIGINT), -1)) AS cart_product_ids
FROM (SELECT DISTINCT ON (_id) * FROM shop_events
      WHERE collection = 'checkout_success' AND product_id IS NULL AND len(cart_products) > 0)
