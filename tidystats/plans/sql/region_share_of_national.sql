-- Each member region's count as a percentage of the national figure of the
-- same table, breakdown, measure and year (halves away from zero).
WITH per_label AS (
    SELECT table_code, dimension_1, dimension_2, measure, year, region, max(value) AS value
    FROM observations WHERE unit = 'Anzahl' AND year IS NOT NULL
    GROUP BY table_code, dimension_1, dimension_2, measure, year, region
), nat AS (SELECT * FROM per_label WHERE region = 'Bundesgebiet')
SELECT p.table_code, p.dimension_1, p.dimension_2, p.measure, p.year, r.code, p.value,
       n.value AS national_value,
       CAST(round(CAST(CAST(p.value * 100.0 / nullif(n.value, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct
FROM per_label p JOIN regions r ON p.region = r.region
LEFT JOIN nat n ON p.table_code IS NOT DISTINCT FROM n.table_code
  AND p.dimension_1 IS NOT DISTINCT FROM n.dimension_1 AND p.dimension_2 IS NOT DISTINCT FROM n.dimension_2
  AND p.measure IS NOT DISTINCT FROM n.measure AND p.year IS NOT DISTINCT FROM n.year
