-- Each URL to crawl with its latest fetched page and whether it can serve names and images.
WITH urls AS (
  SELECT DISTINCT current_url AS url FROM shop_events
  WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
                       'product_detail_recommendation_visible') AND current_url IS NOT NULL
),
latest AS (
  SELECT url, arg_max(struct_pack(status_code, fetched_at, has_html := html IS NOT NULL), (fetched_at, status_code)) AS p
  FROM product_pages GROUP BY url
)
SELECT u.url, l.p.status_code AS status_code, CAST(l.p.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at,
       coalesce(l.p.status_code = 200 AND l.p.has_html, false) AS name_page,
       coalesce(l.p.status_code < 400 AND l.p.has_html, false) AS image_page
FROM urls u LEFT JOIN latest l ON l.url = u.url
