SELECT product_id, price, sale_price, run_id, observed_at, seq
FROM ${history_steps}
WHERE row_no = 1 OR differs
