WITH stamped AS (
    SELECT *, dense_rank() OVER (ORDER BY observed_at::DATE) AS run_id
    FROM ${normalize_cards}
)
SELECT seq, name,
       first_value(category) OVER in_order AS category,
       first_value(link) OVER in_order AS link,
       first_value(run_id) OVER in_order AS first_run_id,
       price, sale_price, run_id, observed_at
FROM stamped
WHERE error IS NULL
WINDOW in_order AS (PARTITION BY name ORDER BY observed_at, seq)
QUALIFY row_number() OVER in_order = 1
     OR price IS DISTINCT FROM lag(price) OVER in_order
     OR sale_price IS DISTINCT FROM lag(sale_price) OVER in_order
