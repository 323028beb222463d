-- Each product's category without a query string.
SELECT product_id, split_part(category, '?', 1) AS category
FROM products
