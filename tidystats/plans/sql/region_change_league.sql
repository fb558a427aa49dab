-- Regions ranked by the change of beds per 100,000 from the year before the
-- report year (2022) to the report year (2023); regions with a rate in both.
WITH cap AS (
    SELECT c.year, r.code, r.name_en,
           CAST(round(CAST(CAST(c.beds * 100000 / nullif(r.population, 0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS rate
    FROM (SELECT year, region, max(CASE WHEN measure = 'Betten aufgestellt gesamt' THEN value END) AS beds
          FROM observations
          WHERE table_code = '47310-09' AND dimension_1 = 'Alle Einrichtungen' AND year IN (2022, 2023)
          GROUP BY year, region) c
    JOIN regions r ON c.region = r.region
), pair AS (
    SELECT code, name_en,
           max(CASE WHEN year = 2022 THEN rate END) AS rate_from,
           max(CASE WHEN year = 2023 THEN rate END) AS rate_to
    FROM cap WHERE rate IS NOT NULL
    GROUP BY code, name_en
), changed AS (
    SELECT code, name_en, rate_from, rate_to,
           CAST(round(CAST(CAST(rate_to - rate_from AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS change,
           CASE WHEN rate_from = 0 THEN 0.0
                ELSE CAST(round_even(CAST(CAST((rate_to - rate_from) / rate_from * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS pct_change
    FROM pair WHERE rate_from IS NOT NULL AND rate_to IS NOT NULL
)
SELECT code, name_en, 2022 AS from_year, 2023 AS to_year, rate_from, rate_to, change, pct_change,
       CAST(row_number() OVER (ORDER BY change DESC, code ASC) AS INTEGER) AS position
FROM changed
