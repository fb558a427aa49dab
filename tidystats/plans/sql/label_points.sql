-- Vertex mean of the main exterior ring of every mapped feature.
WITH r AS (
    SELECT feature_id, name, geometry, gtype, CASE WHEN gtype = 'Polygon' THEN (CASE WHEN coalesce(len(TRY_CAST(coords AS DOUBLE[][][])), 0) > 0 THEN [TRY_CAST(coords AS DOUBLE[][][])[1]] ELSE CAST([] AS DOUBLE[][][]) END) WHEN gtype = 'MultiPolygon' THEN coalesce(list_transform(list_filter(TRY_CAST(coords AS DOUBLE[][][][]), lambda p: len(p) > 0), lambda p: p[1]), CAST([] AS DOUBLE[][][])) ELSE CAST([] AS DOUBLE[][][]) END AS rings FROM (SELECT feature_id, name, geometry, CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS gtype, CASE WHEN json_valid(geometry) THEN json_extract(geometry, '$.coordinates') END AS coords FROM (SELECT DISTINCT ON (feature_id) * FROM boundaries))
), m AS (
    SELECT feature_id, name,
           rings[list_position(list_transform(rings, lambda q: len(q)), list_max(list_transform(rings, lambda q: len(q))))] AS ring
    FROM r WHERE len(rings) > 0
)
SELECT m.feature_id, g.code,
       list_sum(list_transform(ring, lambda p: p[1])) / len(ring) AS label_x,
       list_sum(list_transform(ring, lambda p: p[2])) / len(ring) AS label_y
FROM m JOIN regions g ON m.name = g.region
WHERE len(m.ring) > 0
