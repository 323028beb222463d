SELECT request_id, position, location_id, id, title, quantity, fetched_at,
       lag(fetched_at) OVER in_order AS last_out_at
FROM ${parse_product_feed}
WHERE list_contains(requested_ids, id) AND quantity IS NOT NULL
WINDOW in_order AS (PARTITION BY location_id, id ORDER BY fetched_at, request_id, position)
QUALIFY quantity > 0 AND lag(quantity) OVER in_order <= 0
