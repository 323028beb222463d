SELECT round(100 * count(sale_price) / nullif(count(*), 0))::BIGINT AS percent_discounted
FROM price_history
