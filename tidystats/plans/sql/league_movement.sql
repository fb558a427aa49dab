-- League position per year by beds per 100,000 and the move since the year before.
WITH cap AS (
    SELECT c.year, r.code, r.name_en, CAST(round(CAST(CAST(c.beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS rate FROM (SELECT year, region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds FROM observations WHERE table_code = '47310-09' AND dimension_1 = 'Alle Einrichtungen' AND year IS NOT NULL GROUP BY year, region) c JOIN regions r ON c.region = r.region
), ranked AS (
    SELECT year, code, rate AS beds_per_100k,
           CAST(row_number() OVER (PARTITION BY year ORDER BY rate DESC, code ASC) AS INTEGER) AS position
    FROM cap WHERE rate IS NOT NULL
)
SELECT c.year, c.code, c.beds_per_100k, c.position, p.position AS prev_position,
       CAST(p.position - c.position AS INTEGER) AS moved
FROM ranked c LEFT JOIN ranked p ON p.code = c.code AND p.year = c.year - 1
