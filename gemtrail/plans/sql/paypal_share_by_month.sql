-- Per checkout month: checkouts, PayPal ones, unknown method and the PayPal share.
WITH c AS (
  SELECT DISTINCT ON (_id) * FROM shop_events WHERE collection = 'checkout_success'
),
m AS (
  SELECT coalesce(strftime(CAST(make_timestamp(TRY_CAST(nullif(regexp_extract(time_stamp, '"\$numberInt"\s*:\s*"([0-9]+)"', 1), '') AS BIGINT) * 1000000) AS DATE), '%Y-%m'), 'Unknown') AS year_month,
         is_paypal
  FROM c
)
SELECT year_month, count(*) AS checkouts, count(*) FILTER (WHERE is_paypal) AS paypal,
       count(*) FILTER (WHERE is_paypal IS NULL) AS unknown_method,
       CAST(count(*) FILTER (WHERE is_paypal) AS DOUBLE) / count(*) AS share
FROM m GROUP BY year_month
