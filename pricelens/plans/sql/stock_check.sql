SELECT request_id, position, location_id, id, title, offer, price
FROM ${parse_product_feed}
WHERE list_contains(requested_ids, id) AND quantity > 0
