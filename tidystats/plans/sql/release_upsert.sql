-- Each fact key with the statement of its most recently published workbook.
SELECT table_code, region, dimension_1, dimension_2, measure, year, unit, value, value_flag, source_path, row_no, published_at FROM (SELECT t.*, row_number() OVER (PARTITION BY table_code, region, dimension_1, dimension_2, measure, year, unit ORDER BY published_at DESC NULLS LAST, source_path DESC, value DESC NULLS LAST, row_no ASC) AS k FROM (SELECT o.*, p.published_at FROM observations o LEFT JOIN (SELECT source_path, min(published_at) AS published_at FROM releases GROUP BY source_path) p ON o.source_path = p.source_path) t) WHERE k = 1
