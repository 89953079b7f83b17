-- Per event type: rows, distinct events, rows with a product and the UTC date range.
WITH e AS (
  SELECT *, CASE
      WHEN regexp_matches(time_stamp, '^[0-9]+$') THEN time_stamp
      ELSE nullif(regexp_extract(time_stamp, '^\{\s*"\$number(Int|Long)"\s*:\s*"([0-9]+)"\s*\}$', 2), '') END AS secs
  FROM shop_events
)
SELECT collection, count(*) AS events, count(DISTINCT _id) AS distinct_events, count(product_id) AS with_product,
       min(CAST(make_timestamp(CAST(secs AS BIGINT) * 1000000) AS DATE)) AS first_date,
       max(CAST(make_timestamp(CAST(secs AS BIGINT) * 1000000) AS DATE)) AS last_date
FROM e GROUP BY collection
