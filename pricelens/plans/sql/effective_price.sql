SELECT *, coalesce(sale_price, price) AS effective_price
FROM price_history
