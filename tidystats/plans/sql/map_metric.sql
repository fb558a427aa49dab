-- Every boundary feature with the report-year bed rate, display name and 0-1 scale value.
WITH cap AS (
    SELECT r.code, r.name_en,
           CAST(round(CAST(CAST(c.beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS rate
    FROM (SELECT region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds
          FROM observations WHERE table_code = '47310-09' AND year = 2023 AND dimension_1 = 'Alle Einrichtungen'
          GROUP BY region) c
    JOIN regions r ON c.region = r.region
), b AS (SELECT min(rate) AS lo, max(rate) AS hi FROM cap),
f AS (SELECT DISTINCT ON (feature_id) feature_id, name FROM boundaries)
SELECT f.feature_id, f.name, g.code, coalesce(cap.name_en, f.name) AS display_name, cap.rate AS metric,
       CASE WHEN cap.rate IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0
            ELSE (cap.rate - b.lo) / (b.hi - b.lo) END AS scaled
FROM f LEFT JOIN regions g ON f.name = g.region LEFT JOIN cap ON g.code = cap.code, b
