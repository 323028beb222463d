WITH steps AS (
    FROM ${history_steps} WHERE observed_at::DATE <= DATE '2024-12-20'
), points AS (
    SELECT product_id, row_no AS point_no, observed_at::DATE AS date, paid AS price
    FROM steps
    UNION ALL
    SELECT product_id, max(row_no) + 1, DATE '2024-12-20', last(paid ORDER BY row_no)
    FROM steps
    GROUP BY product_id
)
SELECT *, strftime(date, '%m-%d') AS date_label, coalesce('$' || price, 'n/a') AS price_label
FROM points
