SELECT product_id, price, sale_price, run_id, observed_at, seq
FROM price_history
