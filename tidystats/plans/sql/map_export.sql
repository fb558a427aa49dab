-- Every boundary feature with each of the three map metrics of the report year and its 0-1 scale value.
WITH wide AS (
    SELECT region,
           max(value) FILTER (table_code = '47310-09' AND measure = 'Betten aufgestellt gesamt') AS beds,
           max(value) FILTER (table_code = '47310-09' AND measure = 'Betten darunter Intensivpflege') AS icu_beds,
           max(value) FILTER (table_code = '47310-12' AND measure = 'Vollzeitäquivalente Pflegedienst') AS nursing,
           bool_or(table_code = '47310-09') AS has_beds, bool_or(table_code = '47310-12') AS has_staff
    FROM observations WHERE table_code IN ('47310-09', '47310-12') AND year = 2023 AND dimension_1 = 'Alle Einrichtungen' GROUP BY region
), reports AS (
    SELECT r.code, r.name_en, unnest([
        {metric: 'beds_per_100k', value: CAST(round(CAST(CAST(beds * 100000 / nullif(population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE)},
        {metric: 'icu_beds_per_100k', value: CAST(round(CAST(CAST(icu_beds * 100000 / nullif(population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE)},
        {metric: 'beds_per_nursing_fte', value: CASE WHEN has_staff THEN
            CAST(round(CAST(CAST(beds / nullif(nursing, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END}], recursive := true)
    FROM wide JOIN regions r USING (region) WHERE has_beds
), bounds AS (SELECT metric, min(value) AS lo, max(value) AS hi FROM reports GROUP BY metric),
metrics(metric) AS (VALUES ('beds_per_100k'), ('icu_beds_per_100k'), ('beds_per_nursing_fte')),
features AS (SELECT DISTINCT ON (feature_id) feature_id, name FROM boundaries)
SELECT m.metric, f.feature_id, f.name, g.code, coalesce(r.name_en, f.name) AS display_name, r.value,
       CASE WHEN r.value IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0 ELSE (r.value - b.lo) / (b.hi - b.lo) END AS scaled
FROM features f CROSS JOIN metrics m LEFT JOIN regions g ON f.name = g.region
LEFT JOIN reports r ON r.code = g.code AND r.metric = m.metric LEFT JOIN bounds b ON b.metric = m.metric
