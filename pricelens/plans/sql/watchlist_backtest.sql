SELECT targets.product_id, price_point,
       count(seq) FILTER (old_paid IS NULL OR old_paid >= price_point) AS crossings,
       min(observed_at) AS first_hit_at,
       coalesce(sum(epoch_us(coalesce(next_at, (SELECT max(observed_at) FROM price_history)))
                    - epoch_us(observed_at)), 0)::BIGINT / 3600000000 AS hours_below
FROM (
    SELECT DISTINCT product_id, price_point
    FROM products JOIN watchlist USING (name)
    WHERE price_point IS NOT NULL
) AS targets
LEFT JOIN ${history_steps} AS hits ON hits.product_id = targets.product_id AND paid < price_point
GROUP BY targets.product_id, price_point
