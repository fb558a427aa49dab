-- The findings as read back from their JSON file: the findings row itself.
WITH nt AS (
    SELECT year,
           max(CASE WHEN measure = 'Einrichtungen insgesamt' THEN value END) AS hospitals,
           max(CASE WHEN measure = 'Betten aufgestellt insgesamt' THEN value END) AS beds,
           max(CASE WHEN measure = 'Behandlungsfälle Anzahl' THEN value END) AS cases,
           max(CASE WHEN measure = 'Mittlere Verweildauer' THEN value END) AS los,
           max(CASE WHEN measure = 'Mittlere Bettenauslastung' THEN value END) AS occ
    FROM observations
    WHERE table_code = '47310-01' AND region = 'Bundesgebiet'
      AND unit IN ('Anzahl', 'in Tagen', 'in Prozent') AND year IS NOT NULL
    GROUP BY year
), cap AS (
    SELECT r.code, r.name_en,
           CAST(round(CAST(CAST(c.beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS rate
    FROM (SELECT region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds
          FROM observations
          WHERE table_code = '47310-09' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
          GROUP BY region) c
    JOIN regions r ON c.region = r.region
), st AS (
    SELECT r.code, r.name_en,
           CAST(round(CAST(CAST(b.beds / nullif(s.fte_nursing, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS bpn
    FROM regions r
    JOIN (SELECT region, max(CASE WHEN measure = 'Vollzeitäquivalente Pflegedienst' THEN value END) AS fte_nursing
          FROM observations
          WHERE table_code = '47310-12' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
          GROUP BY region) s ON r.region = s.region
    JOIN (SELECT region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds
          FROM observations
          WHERE table_code = '47310-09' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
          GROUP BY region) b ON r.region = b.region
), ends AS (
    SELECT min(year) AS first_year, max(year) AS last_year FROM nt
), f AS (
    SELECT nt.* FROM nt JOIN ends ON nt.year = ends.first_year
), l AS (
    SELECT nt.* FROM nt JOIN ends ON nt.year = ends.last_year
), hi AS (
    SELECT name_en, rate FROM cap WHERE rate IS NOT NULL ORDER BY rate DESC, code ASC LIMIT 1
), lo AS (
    SELECT name_en, rate FROM cap WHERE rate IS NOT NULL ORDER BY rate ASC, code DESC LIMIT 1
), tenths AS (
    SELECT sum(CAST(round(rate * 10) AS HUGEINT)) AS s, count(*) AS n FROM cap WHERE rate IS NOT NULL
), mean AS (
    SELECT CASE WHEN n = 0 THEN NULL
                WHEN 2 * (s - (s // n) * n) > n THEN (s // n) + 1
                WHEN 2 * (s - (s // n) * n) < n THEN (s // n)
                WHEN (s // n) % 2 = 0 THEN (s // n)
                ELSE (s // n) + 1 END / 10.0 AS mean_rate
    FROM tenths
), lean AS (
    SELECT name_en, bpn FROM st WHERE bpn IS NOT NULL ORDER BY bpn DESC, code DESC LIMIT 1
), rich AS (
    SELECT name_en, bpn FROM st WHERE bpn IS NOT NULL ORDER BY bpn ASC, code ASC LIMIT 1
)
SELECT e.first_year, e.last_year,
       CAST(trunc(f.hospitals) AS BIGINT) AS hospitals_first,
       CAST(trunc(l.hospitals) AS BIGINT) AS hospitals_last,
       CASE WHEN f.hospitals IS NULL OR l.hospitals IS NULL THEN NULL WHEN f.hospitals = 0 THEN 0.0
            ELSE CAST(round_even(CAST(CAST((l.hospitals - f.hospitals) / f.hospitals * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS hospitals_pct_change,
       CAST(trunc(f.beds) AS BIGINT) AS beds_first,
       CAST(trunc(l.beds) AS BIGINT) AS beds_last,
       CASE WHEN f.beds IS NULL OR l.beds IS NULL THEN NULL WHEN f.beds = 0 THEN 0.0
            ELSE CAST(round_even(CAST(CAST((l.beds - f.beds) / f.beds * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS beds_pct_change,
       CAST(trunc(f.cases) AS BIGINT) AS cases_first,
       CAST(trunc(l.cases) AS BIGINT) AS cases_last,
       CASE WHEN f.cases IS NULL OR l.cases IS NULL THEN NULL WHEN f.cases = 0 THEN 0.0
            ELSE CAST(round_even(CAST(CAST((l.cases - f.cases) / f.cases * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS cases_pct_change,
       CAST(round_even(CAST(CAST(f.los AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS los_first,
       CAST(round_even(CAST(CAST(l.los AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS los_last,
       CAST(round_even(CAST(CAST(f.occ AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS occupancy_first,
       CAST(round_even(CAST(CAST(l.occ AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS occupancy_last,
       hi.name_en AS highest_region, hi.rate AS highest_value,
       lo.name_en AS lowest_region, lo.rate AS lowest_value,
       CAST(round_even(CAST(CAST(hi.rate / nullif(lo.rate, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS disparity_ratio,
       mean.mean_rate,
       lean.name_en AS leanest_region, lean.bpn AS leanest_beds_per_nurse_fte,
       rich.name_en AS richest_region, rich.bpn AS richest_beds_per_nurse_fte
FROM ends e
LEFT JOIN f ON true LEFT JOIN l ON true LEFT JOIN hi ON true LEFT JOIN lo ON true
LEFT JOIN mean ON true LEFT JOIN lean ON true LEFT JOIN rich ON true
