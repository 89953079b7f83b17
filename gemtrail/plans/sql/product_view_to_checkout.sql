-- Per product: detail views, checkouts and the view-to-purchase rate, each event counted once.
WITH e AS (SELECT DISTINCT ON (_id) * FROM shop_events WHERE product_id IS NOT NULL),
p AS (
  SELECT product_id,
         count(*) FILTER (WHERE collection = 'view_product_detail') AS views,
         count(*) FILTER (WHERE collection = 'checkout_success') AS checkouts
  FROM e GROUP BY product_id
)
SELECT product_id, views, checkouts,
       CASE WHEN views > 0 THEN CAST(checkouts AS DOUBLE) / views END AS conversion
FROM p WHERE views + checkouts > 0
