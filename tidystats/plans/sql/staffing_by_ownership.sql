-- Report-year staff counts per member region and facility breakdown.
WITH st AS (
    SELECT region, dimension_1,
           max(CASE WHEN measure = 'Vollzeitäquivalente gesamt' THEN value END) AS fte_total,
           max(CASE WHEN measure = 'Vollzeitäquivalente ärztlicher Dienst' THEN value END) AS fte_physicians,
           max(CASE WHEN measure = 'Vollzeitäquivalente Pflegedienst' THEN value END) AS fte_nursing
    FROM observations WHERE table_code = '47310-12' AND year = 2023
    GROUP BY region, dimension_1
)
SELECT r.code, s.dimension_1, s.fte_total, s.fte_physicians, s.fte_nursing,
       CAST(round(CAST(CAST(s.fte_nursing / nullif(s.fte_total, 0) AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE) AS nursing_share
FROM st s JOIN regions r ON s.region = r.region
