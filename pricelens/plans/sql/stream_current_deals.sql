SELECT name, link, price, sale_price, round(discount_raw)::BIGINT AS discount, observed_at
FROM ${listings_with_discount}
QUALIFY row_number() OVER (PARTITION BY name ORDER BY observed_at DESC, seq DESC) = 1
    AND discount_raw > 25
