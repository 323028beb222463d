SELECT listings.*, product_id, product_id IS NULL AS is_new
FROM listings
LEFT JOIN ${name_index} USING (name)
