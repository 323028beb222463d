WITH run AS (
    SELECT coalesce(max(run_id), 0) + 1 AS run_id
    FROM (SELECT run_id FROM runs
          UNION SELECT first_run_id FROM products
          UNION SELECT run_id FROM price_history)
), stored AS (
    SELECT run_id, 'history' AS kind, price, sale_price FROM price_history
    UNION ALL SELECT run_id, 'history', price, sale_price FROM ${ingest_run}
    UNION ALL SELECT first_run_id, 'product', NULL, NULL FROM products
    UNION ALL SELECT (FROM run), 'product', NULL, NULL FROM ${unknown_names}
    UNION ALL SELECT run_id, 'run', NULL, NULL FROM runs
    UNION ALL SELECT run_id, 'run', NULL, NULL FROM run
)
SELECT run_id,
       count(*) FILTER (kind = 'run') AS run_rows,
       count(*) FILTER (kind = 'product') AS product_rows,
       count(*) FILTER (kind = 'history') AS history_rows,
       sum(price)::DECIMAL(22, 2) AS price_sum,
       sum(sale_price)::DECIMAL(22, 2) AS sale_sum
FROM stored
GROUP BY run_id
