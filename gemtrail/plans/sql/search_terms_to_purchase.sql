-- Per search text: its searches, and the views and checkouts that follow the latest search on their device.
WITH events AS (
  SELECT DISTINCT ON (_id) _id, device_id, collection,
    CASE WHEN collection = 'search_box_action' THEN nullif(trim(regexp_replace(lower(key_search), '\s+', ' ', 'g')), '') END AS search_text,
    TRY_CAST(CASE WHEN regexp_matches(time_stamp, '^[0-9]+$') THEN time_stamp
      ELSE nullif(regexp_extract(time_stamp, '^\{"\$number(Int|Long)"\s*:\s*"([0-9]+)"\}$', 2), '') END AS BIGINT) AS t
  FROM shop_events
),
searches AS (SELECT search_text, count(*) AS searches FROM events WHERE search_text IS NOT NULL GROUP BY search_text),
latest AS (
  SELECT e._id, e.collection, arg_max(s.search_text, (s.t, s._id)) AS search_text
  FROM events e JOIN events s ON s.device_id = e.device_id AND s.t <= e.t AND s.search_text IS NOT NULL
  WHERE e.collection IN ('view_product_detail', 'checkout_success')
  GROUP BY e._id, e.collection
)
SELECT search_text, any_value(searches) AS searches, count(*) FILTER (collection = 'view_product_detail') AS views,
  count(*) FILTER (collection = 'checkout_success') AS checkouts
FROM searches LEFT JOIN latest USING (search_text) GROUP BY search_text
