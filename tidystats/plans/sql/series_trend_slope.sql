-- Least-squares line of each national indicator over the years.
WITH nt AS (
    SELECT year, max(CASE WHEN measure = 'Einrichtungen insgesamt' THEN value END) AS hospitals, max(CASE WHEN measure = 'Betten aufgestellt insgesamt' THEN value END) AS beds, max(CASE WHEN measure = 'Behandlungsfälle Anzahl' THEN value END) AS cases, max(CASE WHEN measure = 'Mittlere Verweildauer' THEN value END) AS avg_length_of_stay_days, max(CASE WHEN measure = 'Mittlere Bettenauslastung' THEN value END) AS bed_occupancy_pct FROM observations WHERE table_code = '47310-01' AND region = 'Bundesgebiet' AND unit IN ('Anzahl', 'in Tagen', 'in Prozent') GROUP BY year
), long AS (
    SELECT 'hospitals' AS series, year, hospitals AS v FROM nt
    UNION ALL SELECT 'beds', year, beds FROM nt
    UNION ALL SELECT 'cases', year, cases FROM nt
    UNION ALL SELECT 'avg_length_of_stay_days', year, avg_length_of_stay_days FROM nt
    UNION ALL SELECT 'bed_occupancy_pct', year, bed_occupancy_pct FROM nt
), pts AS (SELECT * FROM long WHERE year IS NOT NULL AND v IS NOT NULL),
names AS (SELECT * FROM (VALUES ('hospitals'), ('beds'), ('cases'), ('avg_length_of_stay_days'), ('bed_occupancy_pct')) t(series))
SELECT n.series, count(p.v) AS n_points,
       CASE WHEN count(p.v) >= 2 THEN regr_slope(p.v, CAST(p.year AS DOUBLE)) END AS slope,
       CASE WHEN count(p.v) >= 2 THEN regr_intercept(p.v, CAST(p.year AS DOUBLE)) END AS intercept
FROM names n LEFT JOIN pts p ON n.series = p.series
GROUP BY n.series
