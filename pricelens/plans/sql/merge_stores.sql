WITH highest AS (
    SELECT coalesce(max(run_id), 0) AS shift
    FROM (
        SELECT run_id FROM runs
        UNION ALL SELECT first_run_id FROM products
        UNION ALL SELECT run_id FROM price_history
    )
), namesakes AS (
    SELECT * FROM products QUALIFY product_id = max(product_id) OVER (PARTITION BY name)
), both_stores AS (
    SELECT DISTINCT 'main' AS origin, product_id, run_id, seq, observed_at, price, sale_price,
           name, category, first_run_id
    FROM price_history
    LEFT JOIN products USING (product_id)
    UNION ALL
    SELECT 'second', product_id, run_id + shift, seq, observed_at, price, sale_price, name,
           coalesce(namesakes.category, second.category),
           coalesce(namesakes.first_run_id, second.first_run_id + shift)
    FROM ${bootstrap_store} AS second
    LEFT JOIN namesakes USING (name), highest
)
SELECT run_id, seq, observed_at, price, sale_price, name, category, first_run_id
FROM both_stores
WINDOW in_order AS (PARTITION BY product_id, name ORDER BY observed_at, run_id, seq)
QUALIFY count(DISTINCT origin) OVER (PARTITION BY product_id, name) = 1
     OR row_number() OVER in_order = 1
     OR price IS DISTINCT FROM lag(price) OVER in_order
     OR sale_price IS DISTINCT FROM lag(sale_price) OVER in_order
