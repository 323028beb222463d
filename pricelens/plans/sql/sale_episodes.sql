WITH islands AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY product_id ORDER BY row_no) AS island
    FROM ${history_steps}
    WHERE sale_price IS NOT NULL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY island) AS episode_no,
       min(observed_at) AS started_at, last(next_at ORDER BY row_no) AS ended_at,
       first(old_price ORDER BY row_no) AS price_before, min(sale_price) AS lowest_sale_price,
       count(*) AS history_rows
FROM islands
GROUP BY product_id, island
