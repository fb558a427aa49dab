-- Value of each fact per edition against the previous edition that states it.
WITH ed AS (SELECT source_path, min(edition) AS edition FROM releases GROUP BY source_path),
per AS (
    SELECT o.table_code, o.region, o.dimension_1, o.dimension_2, o.measure, o.year, o.unit,
           e.edition, max(o.value) AS value
    FROM observations o JOIN ed e ON o.source_path = e.source_path
    GROUP BY o.table_code, o.region, o.dimension_1, o.dimension_2, o.measure, o.year, o.unit, e.edition
)
SELECT *, lag(edition) OVER w AS prev_edition, lag(value) OVER w AS prev_value,
       value - lag(value) OVER w AS revision
FROM per
WINDOW w AS (PARTITION BY table_code, region, dimension_1, dimension_2, measure, year, unit ORDER BY edition)
