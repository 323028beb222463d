SELECT product_id, day AS snapshot_date, price, sale_price, (day - observed_at::DATE)::INT AS age_days
FROM ${history_steps}
JOIN ${history_days} ON day >= observed_at::DATE AND day < coalesce(next_at::DATE, DATE '9999-12-31')
