-- Cell positions of the canonical long-format fields for every usable data sheet.
WITH hdr AS (
    SELECT DISTINCT ON (source_path, sheet) source_path, sheet,
           list_transform(cells, lambda c: regexp_replace(c.text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS names
    FROM sheet_rows WHERE row_no = 1 AND starts_with(sheet, 'csv-47310-')
), pos AS (
    SELECT source_path, sheet, replace(sheet, 'csv-', '') AS table_code,
           list_max(list_transform(names, lambda n, i: CASE WHEN n = 'Gebiet' THEN i END)) AS region_pos,
           list_max(list_transform(names, lambda n, i: CASE WHEN n = 'Wert' THEN i END)) AS value_pos,
           list_max(list_transform(names, lambda n, i: CASE WHEN n = 'Wertmerkmal' THEN i END)) AS measure_pos,
           list_max(list_transform(names, lambda n, i: CASE WHEN n = 'Jahr' THEN i END)) AS year_pos,
           list_max(list_transform(names, lambda n, i: CASE WHEN n = 'Masseinheit' THEN i END)) AS unit_pos,
           list_max(list_transform(names, lambda n, i: CASE WHEN n = 'Statistik_Name' THEN i END)) AS statistic_pos,
           list_filter(list_transform(names, lambda n, i: CASE WHEN starts_with(n, 'Merkmal_') THEN i END), lambda p: p IS NOT NULL) AS dims,
           list_contains(names, 'Gebiet') AND list_contains(names, 'Wert') AS usable
    FROM hdr
), aligned AS (
    SELECT source_path, sheet, table_code, region_pos, value_pos, measure_pos, year_pos, unit_pos,
           statistic_pos, CAST(dims[1] AS INTEGER) AS dim1_pos, CAST(dims[2] AS INTEGER) AS dim2_pos
    FROM pos WHERE usable
)
SELECT * FROM aligned
