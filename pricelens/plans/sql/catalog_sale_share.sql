SELECT snapshot_date AS sale_date, count(*) AS total_products, count(sale_price) AS sale_products,
       (round(10000 * sale_products / total_products)::INT * 0.01)::DECIMAL(5, 2) AS sale_percentage
FROM ${daily_price_snapshot}
GROUP BY snapshot_date
