-- Per month, events and visitors reaching each step of the purchase funnel.
WITH e AS (
  SELECT _id, device_id,
    CASE collection
      WHEN 'view_product_detail' THEN 1 WHEN 'select_product_option' THEN 2 WHEN 'select_product_option_quality' THEN 2
      WHEN 'add_to_cart_action' THEN 3 WHEN 'view_shopping_cart' THEN 4 WHEN 'checkout' THEN 5 WHEN 'checkout_success' THEN 6
    END AS step_order,
    CASE WHEN regexp_matches(time_stamp, '^[0-9]+$') THEN time_stamp
         ELSE nullif(regexp_extract(time_stamp, '^\{\s*"\$number(Int|Long)"\s*:\s*"([0-9]+)"\s*\}$', 2), '') END AS secs
  FROM shop_events
),
per AS (
  SELECT coalesce(strftime(CAST(make_timestamp(CAST(secs AS BIGINT) * 1000000) AS DATE), '%Y-%m'), 'Unknown') AS year_month,
         step_order, count(DISTINCT _id) AS events, count(DISTINCT device_id) AS visitors
  FROM e WHERE step_order IS NOT NULL GROUP BY 1, 2
)
SELECT year_month, CAST(step_order AS INTEGER) AS step_order,
  ['product view', 'option selected', 'added to cart', 'cart viewed', 'checkout started', 'checkout completed'][step_order] AS step,
  events, visitors,
  CASE WHEN max(visitors) FILTER (WHERE step_order = 1) OVER (PARTITION BY year_month) > 0
       THEN CAST(visitors AS DOUBLE) / max(visitors) FILTER (WHERE step_order = 1) OVER (PARTITION BY year_month) END AS visitor_share
FROM per
