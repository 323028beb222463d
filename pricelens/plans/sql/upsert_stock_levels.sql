SELECT location_id, id, title, price, quantity, quantity > 0 AS in_stock, fetched_at
FROM ${stock_readings}
WHERE row_no = row_count
