-- The items that tell a quantity for an ID, in order per location and ID.
SELECT *,
       row_number() OVER (PARTITION BY location_id, id ORDER BY fetched_at, request_id, position) AS row_no,
       count(*) OVER (PARTITION BY location_id, id) AS row_count
FROM ${parse_product_feed}
WHERE id IS NOT NULL AND quantity IS NOT NULL
