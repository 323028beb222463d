-- Two passes of k-means in integers on each sixteenth of the vectors, measuring all 64 entries.
WITH listed AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) - 1 AS place,
        len(embedding) // 16 AS width
    FROM embeddings
), components AS (
    SELECT vec_id, place // width AS part, place, floor(256 * x)::BIGINT AS value
    FROM listed
    WHERE vec_id NOT IN (SELECT vec_id FROM listed WHERE x IS NULL OR NOT isfinite(x))
), books_0 AS (
    SELECT dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, value AS centre
    FROM components
    QUALIFY entry < 64
), nearest_0 AS (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN books_0 USING (place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), books_1 AS (
    SELECT entry, place, coalesce(floor(sum(value) / count(value)), min(centre))::BIGINT AS centre
    FROM components JOIN nearest_0 USING (vec_id, part) RIGHT JOIN books_0 USING (entry, place)
    GROUP BY entry, place
), nearest_1 AS (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN books_1 USING (place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), books_2 AS (
    SELECT entry, place, coalesce(floor(sum(value) / count(value)), min(centre))::BIGINT AS centre
    FROM components JOIN nearest_1 USING (vec_id, part) RIGHT JOIN books_1 USING (entry, place)
    GROUP BY entry, place
), nearest_2 AS (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN books_2 USING (place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM nearest_2
    GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (
        SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place))
        FROM books_2 JOIN (SELECT DISTINCT part, place FROM components) USING (place)
    ) AS codebooks_sha256
FROM codes JOIN embeddings USING (vec_id)
