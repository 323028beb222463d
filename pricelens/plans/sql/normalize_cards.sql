SELECT DISTINCT seq, name, category, link, price, sale_price, observed_at, error
FROM ${card_amounts}
