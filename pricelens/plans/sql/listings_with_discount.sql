-- Each distinct listing with what a buyer paid and its discount.
SELECT DISTINCT *,
       coalesce(sale_price, price) AS paid,
       (10000 * (price - sale_price))::BIGINT / nullif((100 * price)::BIGINT, 0) AS discount_raw
FROM listings
