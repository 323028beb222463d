-- Cut each text at two hashed places, and move its middle to the end.
WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS digest FROM documents
), drawn AS (
    SELECT doc_id, text, length(text) AS n,
        ('0x' || digest[1:8])::BIGINT % (n + 1) AS one,
        ('0x' || digest[9:16])::BIGINT % (n + 1) AS other,
        CASE
            WHEN text = '' OR regexp_matches(text, '<[PSM]>')
                OR ('0x' || digest[17:24])::BIGINT % 100 >= 90 THEN 'plain'
            WHEN ('0x' || digest[25:32])::BIGINT % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM hashed
), cut AS (
    SELECT *,
        substr(text, 1, least(one, other)) AS head,
        substr(text, least(one, other) + 1, abs(one - other)) AS middle,
        substr(text, greatest(one, other) + 1) AS tail
    FROM drawn
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE text
    END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM cut
