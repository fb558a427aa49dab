-- Per year, the national bed total against the sum of member regions' totals.
WITH per_label AS (
    SELECT year, region, max(value) AS v
    FROM observations
    WHERE table_code = '47310-09' AND dimension_1 = 'Alle Einrichtungen'
      AND measure = 'Betten aufgestellt gesamt' AND year IS NOT NULL
    GROUP BY year, region
), nat AS (
    SELECT year, v AS national_value FROM per_label WHERE region = 'Bundesgebiet'
), reg AS (
    SELECT p.year, sum(p.v) AS regions_sum, count(p.v) AS n_regions
    FROM per_label p WHERE p.region IN (SELECT region FROM regions)
    GROUP BY p.year
)
SELECT coalesce(nat.year, reg.year) AS year, nat.national_value, reg.regions_sum,
       coalesce(reg.n_regions, 0) AS n_regions, reg.regions_sum - nat.national_value AS difference
FROM nat FULL OUTER JOIN reg ON nat.year = reg.year
