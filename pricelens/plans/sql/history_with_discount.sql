-- Every history row with what a buyer paid and its discount. Dividing whole cents keeps it exact.
SELECT *,
       coalesce(sale_price, price) AS paid,
       (10000 * (price - sale_price))::BIGINT / nullif((100 * price)::BIGINT, 0) AS discount_raw
FROM price_history
