-- Per customer: orders, lines, revenue and first and last order dates.
WITH rates(currency, rate) AS (VALUES
    ('CHF', 1.04),
    ('CAD $', 0.75),
    ('zł', 0.25),
    ('CLP', 0.0013),
    ('CRC ₡', 0.0018),
    ('NZD $', 0.61),
    ('Lei', 0.23),
    ('лв.', 0.56),
    ('PEN S/.', 0.27),
    ('₺', 0.11),
    ('GTQ Q', 0.13),
    ('₱', 0.020),
    ('₫', 0.000042),
    ('din.', 1.50),
    ('kn', 0.16),
    ('HKD $', 0.13),
    ('￥', 0.0070),
    ('د.ك.‏', 3.27),
    ('USD $', 1.00),
    ('COP $', 0.00026),
    ('₹', 0.012),
    ('BOB Bs', 0.14),
    ('UYU', 0.025),
    ('DOP $', 0.018),
    ('R$', 0.20),
    ('₲', 0.00014),
    ('€', 1.10),
    ('£', 1.25),
    ('kr', 0.10),
    ('AU $', 0.70),
    ('SGD $', 0.74),
    ('$', 1.00),
    ('Kč', 0.046),
    ('Ft', 0.0034),
    ('Unknown', 0),
    ('MXN $', 0.054)
),
checkouts AS (
  SELECT DISTINCT ON (_id) * FROM shop_events WHERE collection = 'checkout_success'
),
events AS (
  SELECT
    _id AS event_id,
    CASE WHEN regexp_matches(order_id, '^[0-9]+$') THEN order_id
         ELSE nullif(regexp_extract(order_id, '^\{\s*"\$number(Int|Long)"\s*:\s*"([0-9]+)"\s*\}$', 2), '') END AS order_id,
    coalesce(user_id_db, 'Unknown') AS user_key,
    coalesce(ip, 'Unknown') AS location_key,
    coalesce(device_id, 'Unknown') AS device_key,
    CAST(make_timestamp(TRY_CAST(nullif(regexp_extract(time_stamp, '"\$numberInt"\s*:\s*"([0-9]+)"', 1), '') AS BIGINT) * 1000000) AS DATE) AS order_date,
    product_id, amount, price, currency, cart_products
  FROM checkouts
),
item_rows AS (
  SELECT event_id, order_id, user_key, location_key, device_key, order_date,
         unnest(range(1, len(cart_products) + 1)) AS line_number,
         unnest(cart_products) AS item
  FROM events WHERE len(cart_products) > 0
),
raw_lines AS (
  SELECT event_id, order_id, CAST(line_number AS INTEGER) AS line_number,
    coalesce(TRY_CAST(CASE WHEN regexp_matches(item.product_id, '^[0-9]+$') THEN item.product_id
         ELSE nullif(regexp_extract(item.product_id, '^\{\s*"\$number(Int|Long)"\s*:\s*"([0-9]+)"\s*\}$', 2), '') END AS BIGINT), -1) AS product_key,
    user_key, location_key, device_key, order_date,
    item.price AS price_text,
    coalesce(item.currency, 'Unknown') AS currency,
    coalesce(TRY_CAST(CASE WHEN regexp_matches(item.amount, '^[0-9]+$') THEN item.amount
         ELSE nullif(regexp_extract(item.amount, '^\{\s*"\$number(Int|Long)"\s*:\s*"([0-9]+)"\s*\}$', 2), '') END AS BIGINT), 0) AS amount
  FROM item_rows
  UNION ALL
  SELECT event_id, order_id, 0, coalesce(product_id, -1), user_key, location_key, device_key, order_date,
         price, coalesce(currency, 'Unknown'), coalesce(amount, 0)
  FROM events WHERE cart_products IS NULL OR len(cart_products) = 0
),
cleaned AS (
  SELECT *,
    CASE WHEN regexp_matches(price_text, ',[0-9]{1,2}$')
         THEN replace(regexp_replace(replace(price_text, '.', ''), ',([0-9]{1,2})$', '.\1'), ',', '')
         ELSE replace(price_text, ',', '') END AS price_clean
  FROM raw_lines
),
priced AS (
  SELECT *, coalesce(CASE WHEN regexp_matches(price_clean, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                          THEN TRY_CAST(price_clean AS DOUBLE) END, 0.0) AS price
  FROM cleaned
),
lines AS (
SELECT event_id, order_id, line_number, product_key, user_key, location_key, device_key, order_date,
       price, p.currency, amount, CAST(r.rate AS DOUBLE) AS usd_conversion_rate,
       CAST(CAST(price AS DECIMAL(20,4)) * CAST(amount AS DECIMAL(8,0)) * CAST(r.rate AS DECIMAL(8,6)) AS DECIMAL(38,10)) AS line_total
FROM priced p LEFT JOIN rates r ON p.currency = r.currency
)
SELECT user_key, count(DISTINCT event_id) AS orders, count(*) AS lines, CAST(coalesce(round(sum(line_total), 2), 0) AS DECIMAL(38,2)) AS revenue_usd,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM lines GROUP BY user_key
