-- League tables of the three map metrics with gapless positions.
WITH cap AS (
    SELECT r.code, r.name_en,
           CAST(round(CAST(CAST(c.beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS beds_per_100k,
           CAST(round(CAST(CAST(c.icu_beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS icu_beds_per_100k
    FROM (SELECT region,
                 max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds,
                 max(CASE WHEN measure = 'Betten darunter Intensivpflege' THEN value END) AS icu_beds
          FROM observations WHERE table_code = '47310-09' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
          GROUP BY region) c
    JOIN regions r ON c.region = r.region
), st AS (
    SELECT r.code, r.name_en,
           CAST(round(CAST(CAST(b.beds / nullif(s.fte_nursing, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS bpn
    FROM regions r
    JOIN (SELECT region, max(CASE WHEN measure = 'Vollzeitäquivalente Pflegedienst' THEN value END) AS fte_nursing
          FROM observations WHERE table_code = '47310-12' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
          GROUP BY region) s ON r.region = s.region
    JOIN (SELECT region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds
          FROM observations WHERE table_code = '47310-09' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
          GROUP BY region) b ON r.region = b.region
), vals AS (
    SELECT 'beds_per_100k' AS metric, code, name_en, beds_per_100k AS value FROM cap
    UNION ALL SELECT 'icu_beds_per_100k', code, name_en, icu_beds_per_100k FROM cap
    UNION ALL SELECT 'beds_per_nursing_fte', code, name_en, bpn FROM st
)
SELECT metric, code, name_en, value,
       CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, code ASC) AS INTEGER) AS position
FROM vals WHERE value IS NOT NULL
