-- Change of every series against the year before (halves to even).
WITH per_year AS (
    SELECT table_code, region, dimension_1, dimension_2, measure, unit, year, max(value) AS value
    FROM observations WHERE year IS NOT NULL
    GROUP BY table_code, region, dimension_1, dimension_2, measure, unit, year
)
SELECT c.table_code, c.region, c.dimension_1, c.dimension_2, c.measure, c.unit, c.year, c.value,
       p.value AS prev_value, c.value - p.value AS change,
       CASE WHEN p.value = 0 THEN NULL
            ELSE CAST(round_even(CAST(CAST((c.value - p.value) / p.value * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS pct_change
FROM per_year c LEFT JOIN per_year p
  ON c.table_code IS NOT DISTINCT FROM p.table_code AND c.region IS NOT DISTINCT FROM p.region
 AND c.dimension_1 IS NOT DISTINCT FROM p.dimension_1 AND c.dimension_2 IS NOT DISTINCT FROM p.dimension_2
 AND c.measure IS NOT DISTINCT FROM p.measure AND c.unit IS NOT DISTINCT FROM p.unit
 AND p.year = c.year - 1
