SELECT observed_at::DATE AS sale_date, split_part(category, '?', 1) AS category,
       count(DISTINCT name) AS total_products,
       count(DISTINCT name) FILTER (sale_price IS NOT NULL) AS sale_products,
       (round(10000 * sale_products / total_products)::INT * 0.01)::DECIMAL(5, 2) AS sale_percentage
FROM listings
GROUP BY 1, 2
