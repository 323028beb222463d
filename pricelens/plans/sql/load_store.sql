WITH columns(table_name, column_name) AS (
    VALUES ('runs', 'run_id'), ('runs', 'username'), ('runs', 'execution_context'),
           ('products', 'product_id'), ('products', 'name'), ('products', 'category'),
           ('products', 'link'), ('products', 'first_run_id'),
           ('price_history', 'product_id'), ('price_history', 'price'),
           ('price_history', 'sale_price'), ('price_history', 'run_id'),
           ('price_history', 'observed_at'), ('price_history', 'seq'),
           ('watchlist', 'name'), ('watchlist', 'price_point')
), stored AS (
    SELECT 'runs' AS table_name, to_json(runs) AS fields FROM runs
    UNION ALL SELECT 'products', to_json(products) FROM products
    UNION ALL SELECT 'price_history', to_json(price_history) FROM price_history
    UNION ALL SELECT 'watchlist', to_json(watchlist) FROM watchlist
)
SELECT table_name, column_name,
       count(fields) AS row_count,
       count(fields) - count(fields ->> column_name) AS null_count,
       count(DISTINCT fields ->> column_name) AS distinct_count
FROM columns
LEFT JOIN stored USING (table_name)
GROUP BY table_name, column_name
