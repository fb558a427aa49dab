-- Count breakdowns larger than the all-facilities total of their group.
WITH per AS (
    SELECT table_code, region, dimension_2, measure, year, dimension_1, max(value) AS v
    FROM observations WHERE unit = 'Anzahl'
    GROUP BY table_code, region, dimension_2, measure, year, dimension_1
), tot AS (
    SELECT * FROM per WHERE dimension_1 = 'Alle Einrichtungen'
)
SELECT p.table_code, p.region, p.dimension_2, p.measure, p.year, p.dimension_1,
       p.v AS breakdown_value, t.v AS total_value
FROM per p JOIN tot t
  ON p.table_code IS NOT DISTINCT FROM t.table_code AND p.region IS NOT DISTINCT FROM t.region
 AND p.dimension_2 IS NOT DISTINCT FROM t.dimension_2 AND p.measure IS NOT DISTINCT FROM t.measure
 AND p.year IS NOT DISTINCT FROM t.year
WHERE p.dimension_1 IS NOT NULL AND p.dimension_1 <> 'Alle Einrichtungen' AND p.v > t.v
