WITH items AS (
    SELECT DISTINCT item_id
    FROM product_items
    WHERE item_id IS NOT NULL AND product_id IN (
        SELECT product_id FROM ${watchlist_hits} UNION SELECT product_id FROM ${top_deals}
    )
), places AS (
    SELECT DISTINCT item_id, coalesce(location_id, 404) AS location_id
    FROM items
    LEFT JOIN (SELECT unnest(requested_ids) AS item_id, location_id FROM feed_responses)
        USING (item_id)
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY location_id ORDER BY item_id) + 49) // 50 AS request_no
    FROM places
)
SELECT location_id, request_no, list(item_id ORDER BY item_id) AS requested_ids,
       '{"ids":[' || string_agg(item_id, ',' ORDER BY item_id)
       || '],"fulfillment_type":"pickup","location_id":' || location_id
       || ',"shopify_shop_domain":"shop.example"}' AS payload
FROM numbered
GROUP BY location_id, request_no
