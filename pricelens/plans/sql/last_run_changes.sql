WITH ranked AS (
    SELECT *, run_id = (SELECT max(run_id) FROM runs) AS is_current
    FROM ${history_with_discount}
    WHERE run_id <= (SELECT max(run_id) FROM runs)
    QUALIFY row_number() OVER (
        PARTITION BY product_id, is_current ORDER BY observed_at DESC, run_id DESC, seq DESC) = 1
)
SELECT product_id, name, link, was.run_id IS NULL AS is_first,
       now.price AS c_price, now.sale_price AS c_sale_price,
       round(now.discount_raw)::BIGINT AS c_discount,
       was.price AS p_price, was.sale_price AS p_sale_price,
       round(was.discount_raw)::BIGINT AS p_discount,
       CASE WHEN c_sale_price >= p_price THEN 1
            WHEN c_price > p_price AND c_sale_price IS NOT NULL THEN 2 END AS gouge_type
FROM products
JOIN (FROM ranked WHERE is_current) AS now USING (product_id)
LEFT JOIN (FROM ranked WHERE NOT is_current) AS was USING (product_id)
WHERE is_first
   OR (now.observed_at >= was.observed_at
       AND (c_price IS DISTINCT FROM p_price OR c_sale_price IS DISTINCT FROM p_sale_price))
