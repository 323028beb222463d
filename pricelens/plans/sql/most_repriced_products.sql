SELECT product_id, count(*) AS estimated_rows, (SELECT count(*) FROM price_history) AS total_rows
FROM price_history
GROUP BY product_id
HAVING count(*) * 1000 >= (SELECT count(*) FROM price_history)
