WITH late AS (
    SELECT product_id, price, sale_price, 0 AS run_id, observed_at, seq, 'late' AS source
    FROM ${capture_price_changes}
    JOIN (SELECT DISTINCT seq, observed_at FROM listings) USING (seq)
    WHERE status = 'late'
), kept AS (
    SELECT *, row_number() OVER in_order AS place
    FROM (FROM late
          UNION
          SELECT product_id, price, sale_price, run_id, observed_at, seq, 'stored'
          FROM price_history SEMI JOIN late USING (product_id))
    WINDOW in_order AS (PARTITION BY product_id ORDER BY observed_at, source = 'late', run_id, seq)
    QUALIFY place = 1
         OR price IS DISTINCT FROM lag(price) OVER in_order
         OR sale_price IS DISTINCT FROM lag(sale_price) OVER in_order
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY place) AS row_no,
       observed_at, price, sale_price, source
FROM kept
