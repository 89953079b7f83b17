-- Product id and page URL of each product-viewing event, repeats kept.
SELECT CASE WHEN collection = 'product_detail_recommendation_visible' THEN viewing_product_id
            ELSE CAST(product_id AS VARCHAR) END AS product_id,
       current_url AS url
FROM shop_events
WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
                     'product_detail_recommendation_visible')
  AND NOT (CASE WHEN collection = 'product_detail_recommendation_visible' THEN viewing_product_id
                ELSE CAST(product_id AS VARCHAR) END IS NULL AND current_url IS NULL)
