WITH logged AS (
    SELECT DISTINCT * FROM price_history
), medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM logged
    WHERE price > 0
    GROUP BY product_id
)
SELECT run_id, seq, product_id, observed_at, price, median_price,
       if(price > median_price, 'high', 'low') AS kind
FROM logged
JOIN medians USING (product_id)
WHERE price >= 5 * median_price OR 5 * price <= median_price
