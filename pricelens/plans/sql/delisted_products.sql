SELECT p.product_id, p.name,
       (SELECT max(observed_at) FROM listings WHERE listings.name = p.name) AS last_listed_at,
       latest.observed_at AS last_logged_at,
       latest.sale_price IS NOT NULL AS still_on_sale
FROM products AS p
LEFT JOIN ${latest_rows} AS latest USING (product_id)
WHERE p.name NOT IN (
    SELECT name FROM listings
    WHERE observed_at::DATE > (SELECT max(observed_at)::DATE - 7 FROM listings)
)
