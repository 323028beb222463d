WITH texts AS (
    SELECT
        doc_id,
        -- CRC-32 of the ID's digits, bit by bit.
        xor(4294967295, list_reduce(
            flatten([
                [CAST((ascii(digit) >> place) & 1 AS BIGINT) FOR place IN range(8)]
                FOR digit IN string_split(CAST(doc_id AS VARCHAR), '')
            ]),
            lambda crc, one: xor(crc >> 1, (xor(crc, one) & 1) * 3988292384),
            4294967295
        )) % 10 = 0 AS held_out,
        -- The empty word ends a text, and is the context of its first word.
        [''] || regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) || [''] AS words
    FROM documents
),
spelled AS (
    SELECT doc_id, held_out, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM texts
),
tokens AS (
    SELECT doc_id, held_out, lag(c, 2) OVER reading AS a, lag(c) OVER reading AS b, c
    FROM spelled
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place > 1
),
training AS (SELECT a, b, c FROM tokens WHERE NOT held_out),
unigrams AS (SELECT c, count(*) AS n FROM training GROUP BY c),
bigrams AS (SELECT b, c, count(*) AS n FROM training GROUP BY b, c),
trigrams AS (SELECT a, b, c, count(*) AS n FROM training GROUP BY a, b, c),
chances AS (
    SELECT
        doc_id,
        held_out,
        one.n IS NOT NULL AS is_known,
        (coalesce(one.n, 0) + 0.1) / total AS p1,
        p1 + 0.5 * (coalesce(two.n, 0) - coalesce(near.n, 0) * p1) / (coalesce(near.n, 0) + 20) AS p2,
        p2 + 0.5 * (coalesce(three.n, 0) - coalesce(far.n, 0) * p2) / (coalesce(far.n, 0) + 20) AS p3
    FROM (
        SELECT *, (SELECT coalesce(sum(n), 0) + 0.1 * (count(*) + 1) FROM unigrams) AS total
        FROM tokens
    ) t
    LEFT JOIN unigrams one ON one.c = t.c
    LEFT JOIN unigrams near ON near.c = t.b
    LEFT JOIN bigrams two ON two.b = t.b AND two.c = t.c
    LEFT JOIN bigrams far ON far.b = t.a AND far.c = t.b
    LEFT JOIN trigrams three ON three.a = t.a AND three.b = t.b AND three.c = t.c
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(*) FILTER (is_known) AS n_known,
    (SELECT count(*) FROM training) AS train_tokens,
    sum(log10(p1)) AS base_score,
    sum(log10(p3)) AS score,
    pow(10, -avg(log10(p3))) AS perplexity
FROM chances
GROUP BY doc_id, held_out
