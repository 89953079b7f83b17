-- Visits: a device's events in time order, cut where more than 30 minutes pass between neighbours.
WITH events AS (
  SELECT DISTINCT ON (_id) _id, device_id, product_id, current_url, collection,
    TRY_CAST(CASE WHEN regexp_matches(time_stamp, '^[0-9]+$') THEN time_stamp
      ELSE nullif(regexp_extract(time_stamp, '^\{"\$number(Int|Long)"\s*:\s*"([0-9]+)"\}$', 2), '') END AS BIGINT) AS t
  FROM shop_events
),
cut AS (
  SELECT *, t - lag(t) OVER w > 1800 AS begins FROM events WHERE t IS NOT NULL AND device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY t, _id)
),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY device_id ORDER BY t, _id ROWS UNBOUNDED PRECEDING) AS visit FROM cut
)
SELECT device_id, make_timestamp(min(t) * 1000000) AS started_at, make_timestamp(max(t) * 1000000) AS ended_at,
  count(*) AS events, count(DISTINCT product_id) AS products, arg_min_null(current_url, (t, _id)) AS landing_url,
  coalesce(bool_or(collection = 'checkout_success'), false) AS converted
FROM numbered GROUP BY device_id, visit
