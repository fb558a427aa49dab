-- Exterior rings of every boundary feature: order and number of positions.
WITH r AS (
    SELECT feature_id, name, geometry, gtype, CASE WHEN gtype = 'Polygon' THEN (CASE WHEN coalesce(len(TRY_CAST(coords AS DOUBLE[][][])), 0) > 0 THEN [TRY_CAST(coords AS DOUBLE[][][])[1]] ELSE CAST([] AS DOUBLE[][][]) END) WHEN gtype = 'MultiPolygon' THEN coalesce(list_transform(list_filter(TRY_CAST(coords AS DOUBLE[][][][]), lambda p: len(p) > 0), lambda p: p[1]), CAST([] AS DOUBLE[][][])) ELSE CAST([] AS DOUBLE[][][]) END AS rings FROM (SELECT feature_id, name, geometry, CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS gtype, CASE WHEN json_valid(geometry) THEN json_extract(geometry, '$.coordinates') END AS coords FROM (SELECT DISTINCT ON (feature_id) * FROM boundaries))
), x AS (
    SELECT feature_id, unnest(generate_series(1, len(rings))) AS ring_no, unnest(rings) AS ring FROM r
)
SELECT feature_id, CAST(ring_no AS INTEGER) AS ring_no, CAST(len(ring) AS INTEGER) AS n_vertices FROM x
