-- Each device's last filled cart without a checkout at the same time or later, its items priced as sales lines are.
WITH events AS (
  SELECT _id, device_id, email_address, cart_products, coalesce(collection = 'checkout_success', false) AS bought,
    TRY_CAST(CASE WHEN regexp_matches(time_stamp, '^[0-9]+$') THEN time_stamp
      ELSE nullif(regexp_extract(time_stamp, '^\{"\$number(Int|Long)"\s*:\s*"([0-9]+)"\}$', 2), '') END AS BIGINT) AS t
  FROM main.shop_events WHERE device_id IS NOT NULL
),
carts AS (
  SELECT DISTINCT ON (device_id) * FROM events WHERE NOT bought AND len(cart_products) > 0 AND t IS NOT NULL
  ORDER BY device_id, t DESC, _id DESC
),
abandoned AS (
  SELECT * FROM carts c WHERE NOT EXISTS (FROM events e WHERE e.bought AND e.device_id = c.device_id AND e.t >= c.t)
),
shop_events AS (
  SELECT * REPLACE ('checkout_success' AS collection) FROM main.shop_events WHERE _id IN (SELECT _id FROM abandoned)
),
lines AS ({{sales_lines}}
)
SELECT a.device_id, a._id AS event_id, make_timestamp(a.t * 1000000) AS left_at, a.email_address, count(*) AS items,
  CAST(round(coalesce(sum(line_total), 0), 2) AS DECIMAL(38, 2)) AS value_usd, count(*) FILTER (line_total IS NULL) AS unpriced_items
FROM abandoned a JOIN lines l ON l.event_id = a._id GROUP BY ALL
