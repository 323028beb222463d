SELECT product_id, row_no AS version, price, sale_price,
       observed_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current
FROM ${history_steps}
