SELECT product_id, name, link, paid AS price, price_point
FROM products
JOIN ${latest_rows} USING (product_id)
JOIN watchlist USING (name)
WHERE paid < price_point
