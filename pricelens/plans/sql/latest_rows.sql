-- Each product's newest history row.
SELECT *
FROM ${history_with_discount}
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY observed_at DESC, run_id DESC, seq DESC) = 1
