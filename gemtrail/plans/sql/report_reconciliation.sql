-- The three reports' totals and line counts checked against the sales lines.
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
),
stg_location AS (
  SELECT CASE WHEN zip_code IS NULL OR zip_code = '-' THEN 'Unknown' ELSE zip_code END AS zipcode,
         CASE WHEN time_zone IS NULL OR time_zone = '-' THEN 'Unknown' ELSE time_zone END AS timezone,
         CASE WHEN latitude IS NULL OR latitude = '-' THEN -1.0 ELSE CAST(latitude AS DOUBLE) END AS latitude,
         CASE WHEN region_name IS NULL OR region_name = '-' THEN 'Unknown' ELSE region_name END AS region,
         CASE WHEN country_code IS NULL OR country_code = '-' THEN 'Unknown' ELSE country_code END AS country_short,
         CASE WHEN longtitude IS NULL OR longtitude = '-' THEN -1.0 ELSE CAST(longtitude AS DOUBLE) END AS longitude,
         CASE WHEN city_name IS NULL OR city_name = '-' THEN 'Unknown' ELSE city_name END AS city,
         CASE WHEN country_name IS NULL OR country_name = '-' THEN 'Unknown' ELSE country_name END AS country_long,
         CASE WHEN ip IS NULL OR ip = '-' THEN 'Unknown' ELSE ip END AS ip
  FROM ip_locations
  UNION ALL SELECT 'Unknown', 'Unknown', 0.0, 'Unknown', 'Unknown', 0.0, 'Unknown', 'Unknown', 'Unknown'
),
dim_location AS (
  SELECT DISTINCT
    coalesce(l.zipcode, 'Unknown') AS zipcode, coalesce(l.timezone, 'Unknown') AS timezone,
    coalesce(l.latitude, -1.0) AS latitude, coalesce(l.region, 'Unknown') AS region,
    coalesce(l.country_short, 'Unknown') AS country_short, coalesce(l.longitude, -1.0) AS longitude,
    coalesce(l.city, 'Unknown') AS city, coalesce(l.country_long, 'Unknown') AS country_long,
    coalesce(l.ip, 'Unknown') AS ip
  FROM (SELECT coalesce(ip, 'Unknown') AS ip FROM shop_events WHERE collection = 'checkout_success') c
  LEFT JOIN stg_location l ON l.ip = c.ip
),
countries AS (
  SELECT ip, coalesce(min(country_long) FILTER (WHERE country_long <> 'Unknown'), 'Unknown') AS country_name
  FROM dim_location GROUP BY ip
),
stg_product_name AS (
  SELECT CASE WHEN name IS NULL OR name = '-' THEN 'Unknown' ELSE name END AS name,
         CASE WHEN id IS NULL OR id = '-' THEN -1 ELSE CAST(trim(id) AS BIGINT) END AS id
  FROM product_names
  UNION ALL SELECT 'Unknown', -1
),
dim_product AS (
  SELECT DISTINCT c.product_id, n.name AS product_name
  FROM (SELECT DISTINCT coalesce(product_id, -1) AS product_id FROM shop_events WHERE collection = 'checkout_success') c
  JOIN stg_product_name n ON n.id = c.product_id
),
names AS (
  SELECT product_id, coalesce(min(product_name) FILTER (WHERE product_name <> 'Unknown'), 'Unknown') AS product_name
  FROM dim_product GROUP BY product_id
),
by_product AS (
  SELECT coalesce(n.product_name, 'Unknown') AS k, CAST(coalesce(round(sum(l.line_total), 2), 0) AS DECIMAL(38,2)) AS usd, count(*) AS lines
  FROM lines l LEFT JOIN names n ON n.product_id = l.product_key GROUP BY 1
),
by_month AS (
  SELECT coalesce(strftime(order_date, '%Y-%m'), 'Unknown') AS k, CAST(coalesce(round(sum(line_total), 2), 0) AS DECIMAL(38,2)) AS usd, count(*) AS lines
  FROM lines GROUP BY 1
),
by_country AS (
  SELECT coalesce(c.country_name, 'Unknown') AS k, CAST(coalesce(round(sum(l.line_total), 2), 0) AS DECIMAL(38,2)) AS usd, count(*) AS lines
  FROM lines l LEFT JOIN countries c ON c.ip = l.location_key GROUP BY 1
),
totals AS (
  SELECT 'p' AS r, sum(usd) AS usd, sum(lines) AS lines, count(*) AS n FROM by_product
  UNION ALL SELECT 'm', sum(usd), sum(lines), count(*) FROM by_month
  UNION ALL SELECT 'c', sum(usd), sum(lines), count(*) FROM by_country
),
base AS (SELECT CAST(coalesce(round(sum(line_total), 2), 0) AS DECIMAL(38,2)) AS total, count(*) AS lines FROM lines)
SELECT b.total AS total_usd,
  CAST((SELECT usd FROM totals WHERE r = 'p') AS DECIMAL(38,2)) AS by_product,
  CAST((SELECT usd FROM totals WHERE r = 'm') AS DECIMAL(38,2)) AS by_month,
  CAST((SELECT usd FROM totals WHERE r = 'c') AS DECIMAL(38,2)) AS by_country,
  b.lines AS lines,
  (SELECT bool_and(t.lines = b.lines AND abs(t.usd - b.total) <= t.n * 0.005) FROM totals t) AS consistent
FROM base b
