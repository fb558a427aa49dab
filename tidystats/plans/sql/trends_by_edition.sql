-- National indicators per release edition and year.
WITH ed AS (SELECT source_path, min(edition) AS edition FROM releases GROUP BY source_path)
SELECT e.edition, o.year,
       max(CASE WHEN measure = 'Einrichtungen insgesamt' THEN value END) AS hospitals,
       max(CASE WHEN measure = 'Betten aufgestellt insgesamt' THEN value END) AS beds,
       max(CASE WHEN measure = 'Behandlungsfälle Anzahl' THEN value END) AS cases,
       max(CASE WHEN measure = 'Mittlere Verweildauer' THEN value END) AS avg_length_of_stay_days,
       max(CASE WHEN measure = 'Mittlere Bettenauslastung' THEN value END) AS bed_occupancy_pct
FROM observations o JOIN ed e ON o.source_path = e.source_path
WHERE o.table_code = '47310-01' AND o.region = 'Bundesgebiet'
  AND o.unit IN ('Anzahl', 'in Tagen', 'in Prozent') AND o.year IS NOT NULL
GROUP BY e.edition, o.year
