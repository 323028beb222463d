WITH visits AS (
    SELECT url, observed_at,
           count(*) AS card_count,
           count(*) FILTER (error = 'missing_element') AS missing_element,
           count(*) FILTER (error = 'bad_price') AS bad_price,
           count(*) FILTER (error = 'bad_offer') AS bad_offer,
           count(*) FILTER (offer_text IS NOT NULL AND len(price_words) >= 2) AS two_sale_prices
    FROM (SELECT DISTINCT * FROM ${card_amounts})
    GROUP BY url, observed_at
)
SELECT *,
       lag(card_count) OVER (PARTITION BY url ORDER BY observed_at) AS previous_count,
       CASE WHEN missing_element + bad_price + bad_offer = card_count THEN 'broken'
            WHEN card_count < previous_count / 2 THEN 'short'
            ELSE 'ok' END AS state
FROM visits
