-- Data dictionary per table, measure and unit.
SELECT table_code, measure, unit, count(*) AS n_rows, count(value) AS n_values,
       min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT region) AS n_regions, bool_or(region = 'Bundesgebiet') AS has_national
FROM observations GROUP BY table_code, measure, unit
