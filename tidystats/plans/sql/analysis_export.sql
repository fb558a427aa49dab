-- Row counts of the exported results: the three reports and the one findings row.
SELECT 'national_trends' AS result, count(*) AS row_count FROM (
SELECT year,
       max(CASE WHEN measure = 'Einrichtungen insgesamt' THEN value END) AS hospitals,
       max(CASE WHEN measure = 'Betten aufgestellt insgesamt' THEN value END) AS beds,
       max(CASE WHEN measure = 'Behandlungsfälle Anzahl' THEN value END) AS cases,
       max(CASE WHEN measure = 'Mittlere Verweildauer' THEN value END) AS avg_length_of_stay_days,
       max(CASE WHEN measure = 'Mittlere Bettenauslastung' THEN value END) AS bed_occupancy_pct
FROM observations
WHERE table_code = '47310-01' AND region = 'Bundesgebiet'
  AND unit IN ('Anzahl', 'in Tagen', 'in Prozent')
GROUP BY year
)
UNION ALL SELECT 'capacity_by_region', count(*) FROM (
WITH cap AS (
    SELECT region,
           max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds,
           max(CASE WHEN measure = 'Betten darunter Intensivpflege' THEN value END) AS icu_beds,
           max(CASE WHEN measure = 'Bettennutzung insgesamt' THEN value END) AS utilization_pct
    FROM observations
    WHERE table_code = '47310-09' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
    GROUP BY region
)
SELECT r.code, r.name_en, r.population, c.beds, c.icu_beds, c.utilization_pct,
       CAST(round(CAST(CAST(c.beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS beds_per_100k,
       CAST(round(CAST(CAST(c.icu_beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS icu_beds_per_100k
FROM cap c JOIN regions r ON c.region = r.region
)
UNION ALL SELECT 'staffing_by_region', count(*) FROM (
WITH staff AS (
    SELECT region,
           max(CASE WHEN measure = 'Vollzeitäquivalente gesamt' THEN value END) AS fte_total,
           max(CASE WHEN measure = 'Vollzeitäquivalente ärztlicher Dienst' THEN value END) AS fte_physicians,
           max(CASE WHEN measure = 'Vollzeitäquivalente Pflegedienst' THEN value END) AS fte_nursing
    FROM observations
    WHERE table_code = '47310-12' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
    GROUP BY region
), beds AS (
    SELECT region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds
    FROM observations
    WHERE table_code = '47310-09' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
    GROUP BY region
)
SELECT r.code, r.name_en, s.fte_total, s.fte_physicians, s.fte_nursing, b.beds,
       CAST(round(CAST(CAST(s.fte_nursing / nullif(b.beds, 0) AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE) AS nursing_fte_per_bed,
       CAST(round(CAST(CAST(b.beds / nullif(s.fte_nursing, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS beds_per_nursing_fte
FROM regions r JOIN staff s ON r.region = s.region JOIN beds b ON r.region = b.region
)
UNION ALL SELECT 'findings', 1
