WITH recent AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY product_id ORDER BY observed_at DESC, run_id DESC, seq DESC) AS recency
    FROM (SELECT DISTINCT * FROM ${history_with_discount})
    WHERE run_id IN (SELECT run_id FROM ${recent_run_history})
)
SELECT product_id, name, link,
       now.price AS c_price, now.sale_price AS c_sale_price,
       round(now.discount_raw)::BIGINT AS c_discount,
       was.price AS p_price, was.sale_price AS p_sale_price,
       round(was.discount_raw)::BIGINT AS p_discount,
       CASE WHEN c_sale_price >= p_price THEN 1
            WHEN c_price > p_price AND c_sale_price IS NOT NULL THEN 2 END AS gouge_type
FROM products
JOIN (FROM recent WHERE recency = 1) AS now USING (product_id)
JOIN (FROM recent WHERE recency = 2) AS was USING (product_id)
