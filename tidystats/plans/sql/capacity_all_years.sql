-- Bed capacity per member region for every non-NULL year.
WITH cap AS (
    SELECT year, region,
           max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds,
           max(CASE WHEN measure = 'Betten darunter Intensivpflege' THEN value END) AS icu_beds,
           max(CASE WHEN measure = 'Bettennutzung insgesamt' THEN value END) AS utilization_pct
    FROM observations
    WHERE table_code = '47310-09' AND dimension_1 = 'Alle Einrichtungen' AND year IS NOT NULL
    GROUP BY year, region
)
SELECT c.year, r.code, r.name_en, r.population, c.beds, c.icu_beds, c.utilization_pct,
       CAST(round(CAST(CAST(c.beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS beds_per_100k,
       CAST(round(CAST(CAST(c.icu_beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS icu_beds_per_100k
FROM cap c JOIN regions r ON c.region = r.region
