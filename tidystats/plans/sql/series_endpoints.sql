-- First and last year of every series, the values then and the change (halves to even).
WITH per_year AS (
    SELECT table_code, region, dimension_1, dimension_2, measure, unit, year, max(value) AS v
    FROM observations
    GROUP BY table_code, region, dimension_1, dimension_2, measure, unit, year
), ends AS (
    SELECT table_code, region, dimension_1, dimension_2, measure, unit,
           min(year) AS first_year, max(year) AS last_year,
           arg_min_null(v, year) FILTER (WHERE year IS NOT NULL) AS first_value,
           arg_max_null(v, year) FILTER (WHERE year IS NOT NULL) AS last_value
    FROM per_year
    GROUP BY table_code, region, dimension_1, dimension_2, measure, unit
)
SELECT *, CASE WHEN first_value IS NULL OR last_value IS NULL THEN NULL
               WHEN first_value = 0 THEN 0.0
               ELSE CAST(round_even(CAST(CAST((last_value - first_value) / first_value * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS pct_change
FROM ends
