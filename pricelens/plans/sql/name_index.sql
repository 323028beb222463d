SELECT name, max(product_id) AS product_id
FROM products
GROUP BY name
