WITH merged AS (
    SELECT max(product_id) AS product_id, name, list(product_id ORDER BY product_id)[:-2] AS merged_ids
    FROM products
    GROUP BY name
), latest AS (
    SELECT name, price, sale_price, count(*) OVER (PARTITION BY name) AS history_rows
    FROM price_history
    JOIN products USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY observed_at DESC, run_id DESC, seq DESC) = 1
)
SELECT product_id, name, merged_ids, coalesce(history_rows, 0) AS history_rows, price, sale_price
FROM merged
LEFT JOIN latest USING (name)
