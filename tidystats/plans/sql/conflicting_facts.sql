-- Fact keys stated with two or more distinct non-NULL values.
SELECT table_code, region, dimension_1, dimension_2, measure, year, unit,
       min(value) AS min_value, max(value) AS max_value, count(DISTINCT value) AS n_values,
       count(*) AS n_rows, count(DISTINCT source_path) AS n_sources
FROM observations
GROUP BY table_code, region, dimension_1, dimension_2, measure, year, unit
HAVING count(DISTINCT value) >= 2
