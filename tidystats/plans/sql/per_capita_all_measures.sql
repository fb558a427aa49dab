-- Per-100,000 rates of every count measure per table, region, breakdown and year.
WITH per AS (
    SELECT table_code, region, dimension_1, dimension_2, measure, year, max(value) AS value
    FROM observations WHERE unit = 'Anzahl' AND year IS NOT NULL
    GROUP BY table_code, region, dimension_1, dimension_2, measure, year
)
SELECT p.table_code, r.code, p.dimension_1, p.dimension_2, p.measure, p.year, p.value,
       CAST(round(CAST(CAST(p.value * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS per_100k
FROM per p JOIN regions r ON p.region = r.region
