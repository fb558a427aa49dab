-- Measures reported under more than one unit (NULL counting as one) within a table.
SELECT table_code, measure, count(DISTINCT coalesce(unit, chr(0))) AS n_units,
       list_sort(list_distinct(list(unit) FILTER (WHERE unit IS NOT NULL))) AS units,
       bool_or(unit IS NULL) AS has_null_unit, count(*) AS n_rows
FROM observations GROUP BY table_code, measure
HAVING count(DISTINCT coalesce(unit, chr(0))) > 1
