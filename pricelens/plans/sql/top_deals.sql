SELECT product_id, name, link, price, sale_price, round(discount_raw)::BIGINT AS discount
FROM products
JOIN ${latest_rows} USING (product_id)
WHERE discount_raw > 25
ORDER BY discount_raw DESC, product_id
