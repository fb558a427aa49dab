-- Report-year beds and nursing staff per member region and facility breakdown
-- present in both tables, with nursing-to-bed ratios from the unrounded inputs.
WITH staff AS (
    SELECT region, dimension_1,
           max(CASE WHEN measure = 'Vollzeitäquivalente Pflegedienst' THEN value END) AS fte_nursing
    FROM observations
    WHERE table_code = '47310-12' AND year = 2023
    GROUP BY region, dimension_1
), beds AS (
    SELECT region, dimension_1,
           max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds
    FROM observations
    WHERE table_code = '47310-09' AND year = 2023
    GROUP BY region, dimension_1
)
SELECT r.code, b.dimension_1, b.beds, s.fte_nursing,
       CAST(round(CAST(CAST(s.fte_nursing / nullif(b.beds, 0) AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE) AS nursing_fte_per_bed,
       CAST(round(CAST(CAST(b.beds / nullif(s.fte_nursing, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS beds_per_nursing_fte
FROM regions r
JOIN beds b ON r.region = b.region
JOIN staff s ON s.region = b.region AND s.dimension_1 IS NOT DISTINCT FROM b.dimension_1
