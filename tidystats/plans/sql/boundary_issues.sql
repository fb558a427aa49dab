-- Boundary features that cannot be mapped or drawn, one row per issue.
WITH r AS (
    SELECT feature_id, name, geometry, gtype, CASE WHEN gtype = 'Polygon' THEN (CASE WHEN coalesce(len(TRY_CAST(coords AS DOUBLE[][][])), 0) > 0 THEN [TRY_CAST(coords AS DOUBLE[][][])[1]] ELSE CAST([] AS DOUBLE[][][]) END) WHEN gtype = 'MultiPolygon' THEN coalesce(list_transform(list_filter(TRY_CAST(coords AS DOUBLE[][][][]), lambda p: len(p) > 0), lambda p: p[1]), CAST([] AS DOUBLE[][][])) ELSE CAST([] AS DOUBLE[][][]) END AS rings FROM (SELECT feature_id, name, geometry, CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS gtype, CASE WHEN json_valid(geometry) THEN json_extract(geometry, '$.coordinates') END AS coords FROM (SELECT DISTINCT ON (feature_id) * FROM boundaries))
)
SELECT feature_id, 'no_name' AS issue FROM r WHERE name IS NULL
UNION ALL SELECT feature_id, 'unknown_name' FROM r WHERE name IS NOT NULL AND name NOT IN (SELECT region FROM regions)
UNION ALL SELECT feature_id, 'no_geometry' FROM r WHERE geometry IS NULL
UNION ALL SELECT feature_id, 'no_ring' FROM r WHERE geometry IS NOT NULL AND len(rings) = 0
UNION ALL SELECT feature_id, 'open_ring' FROM r
    WHERE list_bool_or(list_transform(rings, lambda q: len(q) > 0 AND q[1] <> q[len(q)]))
