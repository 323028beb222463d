WITH changes AS (
    SELECT *, CASE WHEN sale_price >= old_price THEN 1
                   WHEN price > old_price AND sale_price IS NOT NULL THEN 2 END AS kind
    FROM ${history_steps}
    WHERE row_no > 1 AND differs
)
SELECT coalesce(lower(regexp_extract(link, '://([^/?#]*)', 1)), '') AS shop,
       date_trunc('month', observed_at)::DATE AS month,
       count(*) AS changes, count(*) FILTER (kind = 1) AS type_1, count(*) FILTER (kind = 2) AS type_2,
       count(DISTINCT product_id) FILTER (kind IS NOT NULL) AS flagged_products
FROM changes
JOIN products USING (product_id)
GROUP BY 1, 2
