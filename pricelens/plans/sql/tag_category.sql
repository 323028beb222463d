SELECT seq, url, category
FROM ${card_amounts}
