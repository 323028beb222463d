WITH candidates AS (
    SELECT name, price, sale_price, observed_at, false AS is_listing, seq
    FROM ${name_index}
    JOIN ${latest_rows} USING (product_id)
    UNION ALL
    SELECT name, price, sale_price, observed_at, true, seq
    FROM listings
)
SELECT name, price, sale_price, observed_at,
       CASE WHEN NOT is_listing THEN 'kept'
            WHEN bool_and(is_listing) OVER (PARTITION BY name) THEN 'inserted'
            ELSE 'updated' END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY name ORDER BY observed_at DESC, is_listing DESC, seq DESC) = 1
