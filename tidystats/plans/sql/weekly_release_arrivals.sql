-- Distinct deliveries, files and late files per Monday-based arrival week.
WITH d AS (
    SELECT DISTINCT source_path, received_at,
           CAST(date_trunc('week', received_at) AS TIMESTAMP) AS week_start,
           (epoch_us(received_at) - epoch_us(published_at)) / 86400000000.0 > 30 AS late
    FROM releases WHERE received_at IS NOT NULL
)
SELECT week_start, count(DISTINCT (source_path, received_at)) AS deliveries,
       count(DISTINCT source_path) AS files,
       count(DISTINCT CASE WHEN late THEN source_path END) AS late_files
FROM d GROUP BY week_start
