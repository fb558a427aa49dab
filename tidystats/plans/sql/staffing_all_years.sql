-- Staff counts, beds and ratios per member region and non-NULL year present in both slices.
WITH staff AS (
    SELECT year, region,
           max(CASE WHEN measure = 'Vollzeitäquivalente gesamt' THEN value END) AS fte_total,
           max(CASE WHEN measure = 'Vollzeitäquivalente ärztlicher Dienst' THEN value END) AS fte_physicians,
           max(CASE WHEN measure = 'Vollzeitäquivalente Pflegedienst' THEN value END) AS fte_nursing
    FROM observations
    WHERE table_code = '47310-12' AND dimension_1 = 'Alle Einrichtungen' AND year IS NOT NULL
    GROUP BY year, region
), beds AS (
    SELECT year, region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds
    FROM observations
    WHERE table_code = '47310-09' AND dimension_1 = 'Alle Einrichtungen' AND year IS NOT NULL
    GROUP BY year, region
)
SELECT s.year, r.code, r.name_en, s.fte_total, s.fte_physicians, s.fte_nursing, b.beds,
       CAST(round(CAST(CAST(s.fte_nursing / nullif(b.beds, 0) AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE) AS nursing_fte_per_bed,
       CAST(round(CAST(CAST(b.beds / nullif(s.fte_nursing, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS beds_per_nursing_fte
FROM regions r JOIN staff s ON r.region = s.region
JOIN beds b ON r.region = b.region AND s.year = b.year
