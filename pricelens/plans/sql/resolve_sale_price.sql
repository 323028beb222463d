SELECT seq, offer_text, sale_price, offer_error AS error
FROM ${card_amounts}
