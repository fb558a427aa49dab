-- National facilities, beds and cases indexed to the first complete year.
WITH nt AS (
    SELECT year, max(CASE WHEN measure = 'Einrichtungen insgesamt' THEN value END) AS hospitals, max(CASE WHEN measure = 'Betten aufgestellt insgesamt' THEN value END) AS beds, max(CASE WHEN measure = 'Behandlungsfälle Anzahl' THEN value END) AS cases, max(CASE WHEN measure = 'Mittlere Verweildauer' THEN value END) AS avg_length_of_stay_days, max(CASE WHEN measure = 'Mittlere Bettenauslastung' THEN value END) AS bed_occupancy_pct FROM observations WHERE table_code = '47310-01' AND region = 'Bundesgebiet' AND unit IN ('Anzahl', 'in Tagen', 'in Prozent') GROUP BY year
), complete AS (
    SELECT * FROM nt WHERE year IS NOT NULL AND hospitals IS NOT NULL AND beds IS NOT NULL AND cases IS NOT NULL
), base AS (
    SELECT * FROM complete ORDER BY year LIMIT 1
)
SELECT c.year, c.hospitals / nullif(b.hospitals, 0) * 100 AS hospitals_index,
       c.beds / nullif(b.beds, 0) * 100 AS beds_index, c.cases / nullif(b.cases, 0) * 100 AS cases_index
FROM complete c, base b
