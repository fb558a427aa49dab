-- Unknown region labels with the closest members of the dimension, comparing every label with every member.
WITH members AS (
    SELECT region, code FROM regions UNION ALL SELECT 'Bundesgebiet', NULL
), labels AS (
    SELECT label, sum(n_rows)::BIGINT AS n_rows, sum(n_features)::BIGINT AS n_features FROM (
        SELECT region AS label, count(*) AS n_rows, 0 AS n_features FROM observations GROUP BY region
        UNION ALL SELECT name, 0, count(DISTINCT feature_id) FROM boundaries WHERE name IS NOT NULL GROUP BY name)
    WHERE label NOT IN (SELECT region FROM members) GROUP BY label
), pairs AS (
    SELECT l.label, m.region, m.code, levenshtein(l.folded, m.folded) AS distance
    FROM (SELECT label, trim(regexp_replace(replace(replace(replace(replace(lower(nfc_normalize(label)), 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), '[^\p{L}\p{N}]+', ' ', 'g')) AS folded FROM labels) l,
         (SELECT region, code, trim(regexp_replace(replace(replace(replace(replace(lower(nfc_normalize(region)), 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), '[^\p{L}\p{N}]+', ' ', 'g')) AS folded FROM members) m
    WHERE levenshtein(l.folded, m.folded) <= 2
), nearest AS (
    SELECT label, distance, count(*) AS n, any_value(region) AS region, max(code) AS code FROM pairs GROUP BY label, distance
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY distance) = 1
)
SELECT label, distance::INT AS distance, coalesce(n, 0) AS n_candidates, CASE WHEN n = 1 THEN region END AS region,
       CASE WHEN n = 1 THEN code END AS code, n_rows, n_features
FROM labels LEFT JOIN nearest USING (label)
