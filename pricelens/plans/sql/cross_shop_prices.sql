WITH offers AS (
    SELECT *,
           trim(regexp_replace(lower(nfc_normalize(name)), '[\pZ\t-\r\x{85}]+', ' ', 'g'), ' ') AS name_key,
           lower(regexp_extract(link, '://([^/?#]*)', 1)) AS shop
    FROM ${listings_with_discount}
), latest AS (
    SELECT *
    FROM offers
    WHERE name_key <> '' AND shop <> ''
    QUALIFY row_number() OVER (PARTITION BY name_key, shop ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT name_key, count(*) AS shops, first(shop ORDER BY paid, shop) AS cheapest_shop,
       min(paid) AS lowest_price, max(paid) AS highest_price
FROM latest
WHERE paid > 0
GROUP BY name_key
HAVING count(*) >= 2
