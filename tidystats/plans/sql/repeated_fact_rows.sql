-- Groups of facts equal in every column but the row id, per workbook.
WITH g AS (
    SELECT source_path, count(*) AS n
    FROM observations
    GROUP BY source_path, row_no, table_code, statistic, region, dimension_1, dimension_2,
             measure, year, unit, value, value_flag
    HAVING count(*) > 1
)
SELECT source_path, count(*) AS copy_groups, sum(n - 1) AS extra_rows FROM g GROUP BY source_path
