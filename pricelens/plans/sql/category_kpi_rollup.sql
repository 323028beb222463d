SELECT ['category_month', 'category', 'month', 'all'][grouping(category, month) + 1] AS level,
       category, month, count(*) AS history_rows, count(DISTINCT product_id) AS product_count,
       100 * count(sale_price) / count(*) AS percent_discounted,
       avg(discount_raw) AS average_discount
FROM (SELECT *, date_trunc('month', observed_at)::DATE AS month FROM ${history_with_discount})
JOIN ${product_categories} USING (product_id)
GROUP BY CUBE (category, month)
HAVING count(*) > 0
