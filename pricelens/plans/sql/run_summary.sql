SELECT run_id, username, execution_context, username = 'pi' AS production,
       (SELECT count(*) FROM products WHERE first_run_id = run_id) AS new_products,
       count(seq) AS history_rows,
       count(DISTINCT product_id) AS products_touched,
       count(sale_price) AS sale_rows,
       min(observed_at) AS first_at,
       max(observed_at) AS last_at
FROM runs
LEFT JOIN (SELECT DISTINCT * FROM price_history) USING (run_id)
GROUP BY run_id, username, execution_context
