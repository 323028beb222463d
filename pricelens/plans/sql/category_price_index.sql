WITH month_ends AS (
    SELECT product_id, date_trunc('month', snapshot_date)::DATE AS month,
           arg_max_null(coalesce(sale_price, price), snapshot_date) AS paid
    FROM ${daily_price_snapshot}
    GROUP BY 1, 2
), ratios AS (
    SELECT *, lag(paid) OVER (PARTITION BY product_id ORDER BY month) AS old_paid,
           CASE WHEN paid > 0 AND old_paid > 0 THEN paid / old_paid END AS ratio
    FROM month_ends
)
SELECT category, month, count(ratio) AS matched, coalesce(geomean(ratio), 1) AS monthly_ratio,
       100 * product(monthly_ratio) OVER (PARTITION BY category ORDER BY month) AS price_index
FROM ratios
JOIN ${product_categories} USING (product_id)
GROUP BY category, month
