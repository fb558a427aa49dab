-- Workbook rows delivered more than once, per workbook and sheet.
WITH g AS (
    SELECT source_path, sheet, row_no, count(*) AS n FROM sheet_rows
    GROUP BY source_path, sheet, row_no HAVING count(*) > 1
)
SELECT source_path, sheet, count(*) AS repeated_rows, sum(n - 1) AS extra_copies
FROM g GROUP BY source_path, sheet
