-- Loaded, numeric and flagged rows per workbook once every workbook has arrived.
WITH stored AS (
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
    ), rows_ AS (
        SELECT s.*, a.* EXCLUDE (source_path, sheet)
        FROM sheet_rows s JOIN aligned a ON s.source_path = a.source_path AND s.sheet = a.sheet
        WHERE s.row_no > 1
    )
    SELECT source_path, row_no, table_code, coalesce(regexp_replace(cells[statistic_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS statistic,
           regexp_replace(cells[region_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS region,
           nullif(coalesce(regexp_replace(cells[dim1_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS dimension_1, nullif(coalesce(regexp_replace(cells[dim2_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS dimension_2,
           coalesce(regexp_replace(cells[measure_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS measure, CASE WHEN regexp_full_match(regexp_replace(cells[year_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(cells[year_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS year,
           CASE WHEN unit_pos IS NOT NULL THEN coalesce(regexp_replace(cells[unit_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') END AS unit,
           CASE WHEN cells[value_pos].num IS NOT NULL THEN cells[value_pos].num WHEN regexp_full_match(replace(replace(regexp_replace(cells[value_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_replace(cells[value_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN ('-', '.', '...', 'x', '/') THEN CAST(replace(replace(regexp_replace(cells[value_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.', ''), ',', '.') AS DOUBLE) END AS value, CASE WHEN cells[value_pos] IS NULL OR (cells[value_pos].num IS NULL AND cells[value_pos].text IS NULL) THEN 'missing' WHEN cells[value_pos].num IS NOT NULL THEN NULL WHEN regexp_replace(cells[value_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'missing' WHEN regexp_replace(cells[value_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '-' THEN 'nil' WHEN regexp_replace(cells[value_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '.' THEN 'unknown' WHEN regexp_replace(cells[value_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '...' THEN 'not_available' WHEN regexp_replace(cells[value_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'x' THEN 'not_applicable' WHEN regexp_replace(cells[value_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '/' THEN 'not_publishable' WHEN regexp_full_match(replace(replace(regexp_replace(cells[value_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL ELSE 'unparsed' END AS value_flag
    FROM rows_ WHERE coalesce(regexp_replace(cells[region_pos].text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') <> ''
)
SELECT source_path, count(*) AS total_rows, count(value) AS numeric_rows,
       count(*) - count(value) AS flagged_rows
FROM stored GROUP BY source_path
