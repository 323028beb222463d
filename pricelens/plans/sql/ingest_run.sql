WITH run AS (
    SELECT coalesce(max(run_id), 0) + 1 AS run_id
    FROM (SELECT run_id FROM runs
          UNION SELECT first_run_id FROM products
          UNION SELECT run_id FROM price_history)
), catalogue AS (
    SELECT name, category, link, first_run_id
    FROM products
    WHERE product_id IN (SELECT product_id FROM ${name_index})
    UNION ALL
    SELECT name, category, link, (FROM run)
    FROM ${unknown_names}
)
SELECT seq, name, category, link, first_run_id, price, sale_price, (FROM run) AS run_id, observed_at
FROM ${capture_price_changes}
JOIN (SELECT DISTINCT seq, observed_at FROM listings) USING (seq)
JOIN catalogue USING (name)
WHERE status IN ('new', 'backfilled', 'changed')
