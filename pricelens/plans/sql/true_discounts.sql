WITH steps AS ${history_steps}, starts AS (
    SELECT s.run_id, s.seq, s.product_id, s.observed_at, s.price, s.sale_price,
           min(earlier.paid) FILTER (earlier.paid > 0) AS prior_low,
           round(s.discount_raw)::BIGINT AS claimed_discount
    FROM steps AS s
    JOIN steps AS earlier
      ON earlier.product_id = s.product_id
     AND earlier.row_no < s.row_no
     AND earlier.next_at > s.observed_at - INTERVAL 720 HOUR
    WHERE s.sale_price IS NOT NULL AND s.old_sale_price IS NULL
    GROUP BY ALL
)
SELECT *,
       round((10000 * (prior_low - sale_price))::BIGINT / (100 * prior_low)::BIGINT)::BIGINT
           AS true_discount,
       sale_price >= prior_low AS no_saving
FROM starts
