-- Purchased products (other than -1) with no usable name row.
WITH named AS (
  SELECT DISTINCT CAST(trim(id) AS BIGINT) AS product_id FROM product_names
  WHERE regexp_matches(id, '^\s*[+-]?[0-9]+\s*$') AND name IS NOT NULL AND name <> '-'
),
c AS (
  SELECT coalesce(product_id, -1) AS product_id,
         CAST(make_timestamp(TRY_CAST(nullif(regexp_extract(time_stamp, '"\$numberInt"\s*:\s*"([0-9]+)"', 1), '') AS BIGINT) * 1000000) AS DATE) AS full_date
  FROM shop_events WHERE collection = 'checkout_success'
)
SELECT product_id, count(*) AS checkouts, max(full_date) AS last_date
FROM c WHERE product_id <> -1 AND product_id NOT IN (SELECT product_id FROM named)
GROUP BY product_id
