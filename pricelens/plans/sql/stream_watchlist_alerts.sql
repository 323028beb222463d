SELECT name, price_point, observed_at::DATE AS alert_date,
       min(observed_at) AS first_hit_at, min(paid) AS lowest_price
FROM ${listings_with_discount}
JOIN watchlist USING (name)
WHERE paid < price_point
GROUP BY 1, 2, 3
