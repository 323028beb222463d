SELECT c.category,
       row_number() OVER (PARTITION BY c.category ORDER BY discount_raw DESC, product_id)::INT AS place,
       product_id, name, price, sale_price, round(discount_raw)::BIGINT AS discount,
       count(*) OVER (PARTITION BY c.category) AS category_deals
FROM products
JOIN ${product_categories} AS c USING (product_id)
JOIN ${latest_rows} USING (product_id)
WHERE discount_raw > 25
QUALIFY place <= 10
