WITH matched AS (
    SELECT l.*, product_id, stored.observed_at AS stored_at,
           stored.price AS stored_price, stored.sale_price AS stored_sale_price
    FROM (SELECT DISTINCT * FROM listings) AS l
    LEFT JOIN ${name_index} USING (name)
    LEFT JOIN ${latest_rows} AS stored USING (product_id)
), timely AS (
    SELECT *,
           row_number() OVER in_order = 1 AS is_first,
           if(is_first, stored_price, lag(price) OVER in_order) AS old_price,
           if(is_first, stored_sale_price, lag(sale_price) OVER in_order) AS old_sale_price
    FROM matched
    WHERE stored_at IS NULL OR observed_at >= stored_at
    WINDOW in_order AS (PARTITION BY name ORDER BY observed_at, seq)
)
SELECT seq, name, product_id, price, sale_price,
       CASE WHEN is_first AND product_id IS NULL THEN 'new'
            WHEN is_first AND stored_at IS NULL THEN 'backfilled'
            WHEN price IS DISTINCT FROM old_price OR sale_price IS DISTINCT FROM old_sale_price
            THEN 'changed'
            ELSE 'unchanged' END AS status
FROM timely
UNION ALL
SELECT seq, name, product_id, price, sale_price, 'late'
FROM matched
WHERE observed_at < stored_at
