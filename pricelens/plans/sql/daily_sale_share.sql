SELECT day AS sale_date, count(*) AS total_products, count(*) FILTER (sales > 0) AS sale_products,
       (round(10000 * sale_products / total_products)::INT * 0.01)::DECIMAL(5, 2) AS sale_percentage
FROM (
    SELECT observed_at::DATE AS day, product_id, count(sale_price) AS sales
    FROM price_history
    GROUP BY 1, 2
)
GROUP BY day
ORDER BY day
