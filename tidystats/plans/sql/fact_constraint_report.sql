-- Violations of required columns, the unique region key and the value-or-flag rule.
SELECT 'observations.table_code null' AS "check", count(*) FILTER (WHERE table_code IS NULL) AS violations FROM observations
UNION ALL SELECT 'observations.region null', count(*) FILTER (WHERE region IS NULL) FROM observations
UNION ALL SELECT 'observations.measure null', count(*) FILTER (WHERE measure IS NULL) FROM observations
UNION ALL SELECT 'regions.region null', count(*) FILTER (WHERE region IS NULL) FROM regions
UNION ALL SELECT 'regions.code null', count(*) FILTER (WHERE code IS NULL) FROM regions
UNION ALL SELECT 'regions.name_en null', count(*) FILTER (WHERE name_en IS NULL) FROM regions
UNION ALL SELECT 'regions.population null', count(*) FILTER (WHERE population IS NULL) FROM regions
UNION ALL SELECT 'regions.region repeated', count(*) FROM (SELECT region FROM regions WHERE region IS NOT NULL GROUP BY region HAVING count(*) > 1)
UNION ALL SELECT 'observations.value_flag both', count(*) FILTER (WHERE value IS NOT NULL AND value_flag IS NOT NULL) FROM observations
UNION ALL SELECT 'observations.value_flag neither', count(*) FILTER (WHERE value IS NULL AND value_flag IS NULL) FROM observations
