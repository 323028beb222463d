-- Every card with the words of its price text and the two amounts read from its texts.
WITH words AS (
    SELECT *,
           regexp_extract_all(translate(price_text, '$,', ''), '[^\pZ\t-\r\x{85}]+') AS price_words,
           array_to_string(
               regexp_extract_all(translate(offer_text, '$,', ''), '[^\pZ\t-\r\x{85}]+'), ' ') AS offer,
           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)' AS number
    FROM cards
)
SELECT *,
       string_split(url, '/')[-1] AS category,
       CASE WHEN regexp_full_match(price_words[1], number)
            THEN TRY_CAST(price_words[1] AS DECIMAL(12, 2)) END AS price,
       CASE WHEN regexp_full_match(offer, number)
            THEN TRY_CAST(offer AS DECIMAL(12, 2)) END AS sale_price,
       CASE WHEN len(price_words) > 0 AND price IS NULL THEN 'bad_price' END AS price_error,
       CASE WHEN offer_text IS NOT NULL AND sale_price IS NULL THEN 'bad_offer' END AS offer_error,
       CASE WHEN name IS NULL OR price_text IS NULL THEN 'missing_element'
            ELSE coalesce(price_error, offer_error) END AS error
FROM words
