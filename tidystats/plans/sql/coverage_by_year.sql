-- Rows, values and regions with values per table and year.
SELECT table_code, year, count(*) AS n_rows, count(value) AS n_values,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN region END) AS n_regions
FROM observations GROUP BY table_code, year
