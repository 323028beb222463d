SELECT category, isodow(observed_at)::INT AS weekday,
       count(*) FILTER (paid < old_paid) AS drops,
       count(*) FILTER (paid > old_paid) AS rises,
       drops / nullif(sum(drops) OVER (PARTITION BY category), 0) AS drop_share,
       avg(100 - 100 * paid / old_paid) FILTER (paid < old_paid) AS mean_drop_percent
FROM ${price_moves}
JOIN ${product_categories} USING (product_id)
GROUP BY 1, 2
