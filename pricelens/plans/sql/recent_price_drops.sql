WITH last_moves AS (
    FROM ${price_moves}
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY observed_at DESC, run_id DESC, seq DESC) = 1
)
SELECT product_id, name, observed_at AS dropped_at, old_paid AS old_price, paid AS new_price,
       (round((old_paid - paid)::DECIMAL(24, 2) * 1000000 / (100 * old_paid)::BIGINT)::BIGINT * 0.01)
           ::DECIMAL(5, 2) AS drop_percent,
       paid < earlier_low AS record_low
FROM last_moves
JOIN products USING (product_id)
WHERE paid < old_paid AND observed_at::DATE > (SELECT max(observed_at)::DATE - 7 FROM price_history)
