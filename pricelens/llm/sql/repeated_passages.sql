WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
spelled AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER twenty AS passage
    FROM spelled
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, place + 19 <= n AND row_number() OVER copies > 1 AS is_repeat
    FROM passages
    WINDOW copies AS (PARTITION BY passage ORDER BY doc_id, place)
),
judged AS (
    SELECT doc_id, place, word, bool_or(is_repeat) OVER covering AS is_removed
    FROM repeats
    WINDOW covering AS (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
