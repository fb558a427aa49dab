-- Bounding box of all exterior-ring positions and its middle latitude.
WITH r AS (
    SELECT feature_id, name, geometry, gtype, CASE WHEN gtype = 'Polygon' THEN (CASE WHEN coalesce(len(TRY_CAST(coords AS DOUBLE[][][])), 0) > 0 THEN [TRY_CAST(coords AS DOUBLE[][][])[1]] ELSE CAST([] AS DOUBLE[][][]) END) WHEN gtype = 'MultiPolygon' THEN coalesce(list_transform(list_filter(TRY_CAST(coords AS DOUBLE[][][][]), lambda p: len(p) > 0), lambda p: p[1]), CAST([] AS DOUBLE[][][])) ELSE CAST([] AS DOUBLE[][][]) END AS rings FROM (SELECT feature_id, name, geometry, CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS gtype, CASE WHEN json_valid(geometry) THEN json_extract(geometry, '$.coordinates') END AS coords FROM boundaries)
), p AS (SELECT unnest(flatten(rings)) AS pt FROM r)
SELECT min(pt[1]) AS min_x, max(pt[1]) AS max_x, min(pt[2]) AS min_y, max(pt[2]) AS max_y,
       (min(pt[2]) + max(pt[2])) / 2 AS mid_lat
FROM p
