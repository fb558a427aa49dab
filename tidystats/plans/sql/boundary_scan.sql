-- One row per boundary feature with its GeoJSON geometry type.
SELECT feature_id, source_file, name,
       CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS geometry_type
FROM (SELECT DISTINCT ON (feature_id) * FROM boundaries)
