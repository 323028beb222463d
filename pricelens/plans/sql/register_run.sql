SELECT *,
       (SELECT coalesce(max(run_id), 0) + 1
        FROM (SELECT run_id FROM runs
              UNION SELECT first_run_id FROM products
              UNION SELECT run_id FROM price_history)) AS run_id
FROM listings
