SELECT seq, price_text, price, price_error AS error
FROM ${card_amounts}
