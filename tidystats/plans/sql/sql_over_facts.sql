-- The default question over the facts: rows, values and member regions per table.
SELECT o.table_code, count(*) AS n_rows, count(o.value) AS n_values,
       count(DISTINCT o.region) AS n_regions
FROM observations o JOIN regions r ON o.region = r.region
GROUP BY o.table_code
