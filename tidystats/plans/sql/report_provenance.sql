-- Every published figure that has a value, the fact row that supplies it, and the newest workbook's value.
WITH published AS (SELECT source_path, min(published_at) AS published_at FROM releases GROUP BY source_path),
slots(report, figure, table_code, measure) AS (VALUES
    ('national_trends', 'hospitals', '47310-01', 'Einrichtungen insgesamt'),
    ('national_trends', 'beds', '47310-01', 'Betten aufgestellt insgesamt'),
    ('national_trends', 'cases', '47310-01', 'Behandlungsfälle Anzahl'),
    ('national_trends', 'avg_length_of_stay_days', '47310-01', 'Mittlere Verweildauer'),
    ('national_trends', 'bed_occupancy_pct', '47310-01', 'Mittlere Bettenauslastung'),
    ('capacity_by_region', 'beds', '47310-09', 'Betten aufgestellt gesamt'),
    ('capacity_by_region', 'icu_beds', '47310-09', 'Betten darunter Intensivpflege'),
    ('capacity_by_region', 'utilization_pct', '47310-09', 'Bettennutzung insgesamt'),
    ('staffing_by_region', 'beds', '47310-09', 'Betten aufgestellt gesamt'),
    ('staffing_by_region', 'fte_total', '47310-12', 'Vollzeitäquivalente gesamt'),
    ('staffing_by_region', 'fte_physicians', '47310-12', 'Vollzeitäquivalente ärztlicher Dienst'),
    ('staffing_by_region', 'fte_nursing', '47310-12', 'Vollzeitäquivalente Pflegedienst')
), pinned AS (
    SELECT * FROM observations WHERE dimension_1 = 'Alle Einrichtungen' AND year = 2023 AND table_code IN ('47310-09', '47310-12')
), facts AS (
    SELECT NULL AS code, o.* FROM observations o
    WHERE table_code = '47310-01' AND region = 'Bundesgebiet' AND unit IN ('Anzahl', 'in Tagen', 'in Prozent')
    UNION ALL SELECT r.code, p.* FROM pinned p JOIN regions r USING (region)
), ranked AS (
    SELECT s.report, s.figure, f.*, dense_rank() OVER (PARTITION BY s.report, s.figure, f.code, f.year
                                                       ORDER BY p.published_at DESC NULLS LAST, f.source_path DESC) AS age
    FROM facts f JOIN slots s USING (table_code, measure) LEFT JOIN published p USING (source_path)
    WHERE f.value IS NOT NULL AND (s.report != 'staffing_by_region' OR f.region IN (
        SELECT region FROM pinned GROUP BY region HAVING count(DISTINCT table_code) = 2))
), tops AS (
    SELECT report, year, code, figure, max(value) AS value, count(*) AS n_rows, max(value) FILTER (age = 1) AS newest_value
    FROM ranked GROUP BY ALL
)
SELECT t.report, t.year, t.code, t.figure, t.value, r.source_path, r.row_no, t.n_rows, t.newest_value, t.newest_value != t.value AS outdated
FROM tops t JOIN ranked r ON r.report = t.report AND r.figure = t.figure AND r.value = t.value
    AND r.code IS NOT DISTINCT FROM t.code AND r.year IS NOT DISTINCT FROM t.year
QUALIFY row_number() OVER (PARTITION BY t.report, t.year, t.code, t.figure ORDER BY r.age, r.row_no) = 1
