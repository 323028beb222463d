SELECT product_id, date_trunc('week', observed_at)::DATE AS week_start,
       first(paid ORDER BY row_no) AS first_price, max(paid) AS high_price, min(paid) AS low_price,
       last(paid ORDER BY row_no) AS last_price, count(*) AS points
FROM ${history_steps}
WHERE paid IS NOT NULL
GROUP BY 1, 2
