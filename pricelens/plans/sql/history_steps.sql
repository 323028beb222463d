-- Each distinct history row with its place in its product's time order and its neighbours.
SELECT *,
       row_number() OVER in_order AS row_no,
       lag(price) OVER in_order AS old_price,
       lag(sale_price) OVER in_order AS old_sale_price,
       lag(paid) OVER in_order AS old_paid,
       lag(run_id) OVER in_order AS old_run_id,
       lead(observed_at) OVER in_order AS next_at,
       price IS DISTINCT FROM old_price OR sale_price IS DISTINCT FROM old_sale_price AS differs
FROM (SELECT DISTINCT * FROM ${history_with_discount})
WINDOW in_order AS (PARTITION BY product_id ORDER BY observed_at, run_id, seq)
