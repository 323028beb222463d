-- Every calendar day from the history's first to its last.
SELECT unnest(generate_series(min(observed_at)::DATE, max(observed_at)::DATE, INTERVAL 1 DAY))::DATE AS day
FROM price_history
