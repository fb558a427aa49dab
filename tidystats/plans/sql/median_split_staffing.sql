-- Report-year regions at or above the exact median beds per nursing FTE.
WITH st AS (
    SELECT r.code,
           CAST(round(CAST(CAST(b.beds / nullif(s.fte_nursing, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS bpn
    FROM regions r
    JOIN (SELECT region, max(CASE WHEN measure = 'Vollzeitäquivalente Pflegedienst' THEN value END) AS fte_nursing
          FROM observations WHERE table_code = '47310-12' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
          GROUP BY region) s ON r.region = s.region
    JOIN (SELECT region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds
          FROM observations WHERE table_code = '47310-09' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
          GROUP BY region) b ON r.region = b.region
), rows_ AS (SELECT * FROM st WHERE bpn IS NOT NULL),
med AS (SELECT CAST(quantile_cont(bpn, 0.5) AS DOUBLE) AS median FROM rows_)
SELECT code, bpn AS beds_per_nursing_fte, median, bpn >= median AS at_or_above FROM rows_, med
