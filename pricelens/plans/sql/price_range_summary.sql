WITH periods AS (
    SELECT *, epoch_us(coalesce(next_at, max(observed_at) OVER ())) - epoch_us(observed_at) AS held
    FROM ${history_steps}
)
SELECT product_id,
       min(paid) AS lowest_price,
       first(observed_at ORDER BY paid, observed_at DESC) FILTER (paid IS NOT NULL) AS lowest_at,
       max(paid) AS highest_price,
       last(paid ORDER BY row_no) AS current_price,
       sum(paid::DOUBLE * held) / nullif(sum(held) FILTER (paid IS NOT NULL), 0) AS average_price
FROM periods
GROUP BY product_id
