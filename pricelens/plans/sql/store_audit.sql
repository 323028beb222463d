WITH steps AS ${history_steps}
SELECT 'repeated_row' AS rule, (SELECT count(*) FROM price_history) - count(*) AS violations
FROM steps
UNION ALL SELECT 'unknown_product', count(*) FROM steps ANTI JOIN products USING (product_id)
UNION ALL SELECT 'unknown_run', count(*) FROM steps ANTI JOIN runs USING (run_id)
UNION ALL SELECT 'no_change', count(*) FROM steps WHERE row_no > 1 AND NOT differs
UNION ALL SELECT 'out_of_order', count(*) FROM steps WHERE run_id < old_run_id
UNION ALL SELECT 'not_positive', count(*) FROM steps WHERE price <= 0 OR sale_price <= 0
UNION ALL SELECT 'sale_not_lower', count(*) FROM steps WHERE sale_price >= price
UNION ALL SELECT 'no_history', count(*) FROM products ANTI JOIN steps USING (product_id)
UNION ALL SELECT 'unknown_first_run', count(*) FROM products ANTI JOIN runs ON run_id = first_run_id
UNION ALL SELECT 'shadowed_name', count(*) - count(DISTINCT name) FROM products
UNION ALL SELECT 'unknown_watch', count(*) FROM watchlist ANTI JOIN products USING (name)
