-- Per member region, year and named facility breakdown: beds, the region's
-- all-facilities beds that year and the breakdown's share of them in percent.
WITH per AS (
    SELECT region, year, dimension_1, max(value) AS beds
    FROM observations
    WHERE table_code = '47310-09' AND measure = 'Betten aufgestellt gesamt' AND year IS NOT NULL
    GROUP BY region, year, dimension_1
), tot AS (
    SELECT region, year, max(beds) AS total_beds
    FROM per WHERE dimension_1 = 'Alle Einrichtungen'
    GROUP BY region, year
)
SELECT p.year, r.code, p.dimension_1, p.beds, t.total_beds,
       CAST(round(CAST(CAST(p.beds * 100.0 / nullif(t.total_beds, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS share_pct
FROM per p
JOIN regions r ON r.region = p.region
LEFT JOIN tot t ON t.region = p.region AND t.year = p.year
WHERE p.dimension_1 IS NOT NULL AND p.dimension_1 <> 'Alle Einrichtungen'
