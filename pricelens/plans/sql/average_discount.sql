SELECT round(favg(discount_raw))::BIGINT AS average_discount
FROM ${history_with_discount}
