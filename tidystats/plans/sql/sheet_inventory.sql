-- Every sheet: selected as a data sheet, usable, and its distinct data rows.
WITH per AS (
    SELECT source_path, sheet,
           bool_or(CASE WHEN row_no = 1 THEN list_contains(list_transform(cells, lambda c: regexp_replace(c.text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'Gebiet')
                             AND list_contains(list_transform(cells, lambda c: regexp_replace(c.text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'Wert') END) AS header_ok,
           count(DISTINCT CASE WHEN row_no > 1 THEN row_no END) AS data_rows
    FROM sheet_rows GROUP BY source_path, sheet
)
SELECT source_path, sheet, starts_with(sheet, 'csv-47310-') AS selected,
       CASE WHEN starts_with(sheet, 'csv-47310-') THEN replace(sheet, 'csv-', '') END AS table_code,
       starts_with(sheet, 'csv-47310-') AND coalesce(header_ok, false) AS usable, data_rows
FROM per
