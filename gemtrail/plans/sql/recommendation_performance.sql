-- Per recommendation position: the steps shown, noticed and clicked, and the sales lines of the latest click on their product.
WITH sales AS ({{sales_lines}}
),
events AS (
  SELECT DISTINCT ON (_id) _id, device_id, collection, recommendation_product_id,
    CASE WHEN collection = 'product_detail_recommendation_clicked' THEN recommendation_clicked_position
      ELSE recommendation_product_position END AS place,
    TRY_CAST(CASE WHEN regexp_matches(time_stamp, '^[0-9]+$') THEN time_stamp
      ELSE nullif(regexp_extract(time_stamp, '^\{"\$number(Int|Long)"\s*:\s*"([0-9]+)"\}$', 2), '') END AS BIGINT) AS t
  FROM shop_events
),
steps AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_matches(place, '^[0-9]+$') THEN place
      ELSE nullif(regexp_extract(place, '^\{"\$number(Int|Long)"\s*:\s*"([0-9]+)"\}$', 2), '') END AS BIGINT) AS position
  FROM events WHERE collection IN ('product_detail_recommendation_visible', 'product_detail_recommendation_noticed', 'product_detail_recommendation_clicked')
),
sold AS (
  SELECT l.event_id, l.line_number, any_value(l.line_total) AS line_total, arg_max(c._id, (c.t, c._id)) AS click
  FROM sales l JOIN events e ON e._id = l.event_id
  JOIN steps c ON c.collection = 'product_detail_recommendation_clicked' AND c.device_id = e.device_id AND c.t <= e.t
    AND c.recommendation_product_id = CAST(l.product_key AS VARCHAR)
  GROUP BY l.event_id, l.line_number
),
per_click AS (SELECT click AS _id, count(*) AS n, sum(line_total) AS total FROM sold GROUP BY click)
SELECT position, count(*) FILTER (collection LIKE '%visible') AS shown, count(*) FILTER (collection LIKE '%noticed') AS noticed,
  count(*) FILTER (collection LIKE '%clicked') AS clicked,
  CASE WHEN count(*) FILTER (collection LIKE '%visible') > 0
    THEN count(*) FILTER (collection LIKE '%clicked') / count(*) FILTER (collection LIKE '%visible') END AS click_rate,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS sold_lines, CAST(round(coalesce(sum(total), 0), 2) AS DECIMAL(38, 2)) AS revenue_usd
FROM steps LEFT JOIN per_click USING (_id) GROUP BY position
