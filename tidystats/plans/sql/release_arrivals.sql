-- The release catalogue cleaned to one row per workbook with its arrival delay.
SELECT source_path, min(edition) AS edition, min(published_at) AS published_at,
       min(received_at) AS first_received_at, count(DISTINCT received_at) AS deliveries,
       (epoch_us(min(received_at)) - epoch_us(min(published_at))) / 86400000000.0 AS delay_days,
       (epoch_us(min(received_at)) - epoch_us(min(published_at))) / 86400000000.0 > 30 AS late
FROM releases GROUP BY source_path
