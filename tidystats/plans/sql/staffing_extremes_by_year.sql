-- Per year: leanest and richest staffing and the exact median beds per nursing FTE.
WITH st AS (
    SELECT s.year, r.code, r.name_en, CAST(round(CAST(CAST(b.beds / nullif(s.fte_nursing, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS bpn FROM regions r JOIN (SELECT year, region, max(CASE WHEN measure = 'Vollzeitäquivalente Pflegedienst' THEN value END) AS fte_nursing FROM observations WHERE table_code = '47310-12' AND dimension_1 = 'Alle Einrichtungen' AND year IS NOT NULL GROUP BY year, region) s ON r.region = s.region JOIN (SELECT year, region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds FROM observations WHERE table_code = '47310-09' AND dimension_1 = 'Alle Einrichtungen' AND year IS NOT NULL GROUP BY year, region) b ON r.region = b.region AND s.year = b.year
), rows_ AS (SELECT * FROM st WHERE bpn IS NOT NULL),
med AS (SELECT year, count(*) AS n_regions, CAST(quantile_cont(bpn, 0.5) AS DOUBLE) AS median FROM rows_ GROUP BY year),
lean AS (
    SELECT year, name_en, bpn FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY bpn DESC, code DESC) AS k FROM rows_) WHERE k = 1
), rich AS (
    SELECT year, name_en, bpn FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY bpn ASC, code ASC) AS k FROM rows_) WHERE k = 1
)
SELECT m.year, m.n_regions, lean.name_en AS leanest_region, lean.bpn AS leanest_value,
       rich.name_en AS richest_region, rich.bpn AS richest_value, m.median,
       (SELECT count(*) FROM rows_ r WHERE r.year = m.year AND r.bpn >= m.median) AS n_at_or_above
FROM med m JOIN lean ON m.year = lean.year JOIN rich ON m.year = rich.year
