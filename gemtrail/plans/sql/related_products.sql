-- Per product, the ten products with the most similar sets of viewers.
WITH views AS (
  SELECT DISTINCT device_id, product_id FROM shop_events
  WHERE collection = 'view_product_detail' AND device_id IS NOT NULL AND product_id IS NOT NULL
),
viewers AS (SELECT product_id, count(*) AS n FROM views GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS common_viewers
  FROM views a JOIN views b ON a.device_id = b.device_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
  SELECT p.*, common_viewers / (a.n + b.n - common_viewers) AS similarity
  FROM pairs p JOIN viewers a ON a.product_id = p.product_id JOIN viewers b ON b.product_id = p.related_product_id
)
SELECT product_id, related_product_id, CAST(row_number() OVER w AS INTEGER) AS rank, common_viewers, similarity FROM scored
WINDOW w AS (PARTITION BY product_id ORDER BY similarity DESC, common_viewers DESC, related_product_id)
QUALIFY row_number() OVER w <= 10
