-- Per year: highest and lowest regional bed rate, ratio and exact mean (halves to even).
WITH cap AS (
    SELECT c.year, r.code, r.name_en, CAST(round(CAST(CAST(c.beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS rate FROM (SELECT year, region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds FROM observations WHERE table_code = '47310-09' AND dimension_1 = 'Alle Einrichtungen' AND year IS NOT NULL GROUP BY year, region) c JOIN regions r ON c.region = r.region
), rows_ AS (SELECT * FROM cap WHERE rate IS NOT NULL),
agg AS (
    SELECT year, count(*) AS n_regions,
           sum(CAST(round(rate * 10) AS HUGEINT)) AS s, max(rate) AS mx, min(rate) AS mn
    FROM rows_ GROUP BY year
), hi AS (
    SELECT year, name_en, rate FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY rate DESC, code ASC) AS k FROM rows_) WHERE k = 1
), lo AS (
    SELECT year, name_en, rate FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY rate ASC, code DESC) AS k FROM rows_) WHERE k = 1
)
SELECT a.year, a.n_regions, hi.name_en AS highest_region, hi.rate AS highest_value,
       lo.name_en AS lowest_region, lo.rate AS lowest_value,
       CAST(round_even(CAST(CAST(hi.rate / nullif(lo.rate, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS disparity_ratio,
       CASE WHEN 2 * (a.s - (a.s // a.n_regions) * a.n_regions) > a.n_regions THEN (a.s // a.n_regions) + 1
            WHEN 2 * (a.s - (a.s // a.n_regions) * a.n_regions) < a.n_regions THEN (a.s // a.n_regions)
            WHEN (a.s // a.n_regions) % 2 = 0 THEN (a.s // a.n_regions)
            ELSE (a.s // a.n_regions) + 1 END / 10.0 AS mean_rate
FROM agg a JOIN hi ON a.year = hi.year JOIN lo ON a.year = lo.year
