SELECT product_id, price, sale_price, run_id, observed_at, paid AS effective_price,
       discount_raw, round(discount_raw)::BIGINT AS discount
FROM ${latest_rows}
