-- The names that the catalogue lacks, described by their first listing. IDs are left open.
SELECT name, category, link, observed_at AS first_seen_at,
       count(*) OVER (PARTITION BY name) AS sightings
FROM (SELECT DISTINCT * FROM listings)
WHERE name NOT IN (SELECT name FROM products)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY observed_at, seq) = 1
