WITH steps AS (
    SELECT *, lag(discount_raw) OVER (PARTITION BY product_id ORDER BY row_no) AS old_discount_raw
    FROM ${history_steps}
)
SELECT product_id, name, link,
       price AS c_price, sale_price AS c_sale_price, round(discount_raw)::BIGINT AS c_discount,
       old_price AS p_price, old_sale_price AS p_sale_price,
       round(old_discount_raw)::BIGINT AS p_discount,
       CASE WHEN sale_price >= old_price THEN 1
            WHEN price > old_price AND sale_price IS NOT NULL THEN 2 END AS gouge_type
FROM products
JOIN steps USING (product_id)
WHERE row_no > 1 AND differs
QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id)
