SELECT * EXCLUDE (paid), round(discount_raw)::BIGINT AS discount
FROM ${history_with_discount}
