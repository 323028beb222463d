SELECT id, title, offer, price
FROM ${stock_check}
