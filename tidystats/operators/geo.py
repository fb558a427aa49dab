"""Boundary features for maps: rings, label points, extent and map metrics.

A feature is ``(feature_id, source_file, name, geometry)`` with the GeoJSON
geometry as text. Polygon and MultiPolygon coordinates nest to different
depths, so the coordinates are parsed per geometry type. Only exterior rings
(the first ring of a polygon) are drawn; holes are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystats.operators.indicators import attach_row, minmax_scale

RING = "array<array<double>>"
POLYGON = f"array<{RING}>"
MULTIPOLYGON = f"array<{POLYGON}>"


def geometry_type(geometry: Column | str = "geometry") -> Column:
    """The GeoJSON ``type`` member; NULL for NULL or non-object geometry."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    return F.get_json_object(g, "$.type")


def exterior_rings(geometry: Column | str = "geometry") -> Column:
    """Exterior rings of a geometry in order, as ``array<array<array<double>>>``.

    Polygon: its first ring when it has coordinates. MultiPolygon: the first
    ring of each non-empty part. Anything else (Point, NULL, malformed) gives
    an empty array.
    """
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    kind = geometry_type(g)
    coords = F.get_json_object(g, "$.coordinates")
    poly = F.from_json(coords, POLYGON)
    multi = F.from_json(coords, MULTIPOLYGON)
    empty = F.array().cast(POLYGON)
    from_poly = F.when(F.coalesce(F.size(poly), F.lit(0)) > 0, F.array(F.get(poly, 0)))
    from_multi = F.transform(F.filter(multi, lambda part: F.size(part) > 0),
                             lambda part: F.get(part, 0))
    rings = (F.when(kind == "Polygon", from_poly)
             .when(kind == "MultiPolygon", from_multi))
    return F.coalesce(rings, empty)


def main_ring(rings: Column | str = "rings") -> Column:
    """The ring with the most positions (not the largest area); the first wins a tie."""
    r = F.col(rings) if isinstance(rings, str) else rings
    start = F.array().cast(RING)
    return F.aggregate(r, start, lambda acc, ring: F.when(F.size(ring) > F.size(acc), ring)
                       .otherwise(acc))


def vertex_mean(ring: Column, axis: int) -> Column:
    """Mean of one coordinate over all positions, the closing position included."""
    total = F.aggregate(ring, F.lit(0.0), lambda acc, p: acc + F.get(p, axis))
    return F.when(F.size(ring) > 0, total / F.size(ring))


def distinct_features(features: DataFrame) -> DataFrame:
    """One row per feature id (rows sharing an id are copies)."""
    return features.dropDuplicates(["feature_id"])


def boundary_scan(features: DataFrame) -> DataFrame:
    """One row per feature with its name and geometry type."""
    return distinct_features(features).select(
        "feature_id", "source_file", "name", geometry_type("geometry").alias("geometry_type"))


def feature_rings(features: DataFrame) -> DataFrame:
    """One row per exterior ring: its 1-based order and number of positions."""
    rings = distinct_features(features).select("feature_id",
                                               exterior_rings("geometry").alias("rings"))
    return rings.select("feature_id", F.posexplode("rings").alias("pos", "ring")).select(
        "feature_id", (F.col("pos") + 1).cast("int").alias("ring_no"),
        F.size("ring").cast("int").alias("n_vertices"))


def label_points(features: DataFrame, regions: DataFrame) -> DataFrame:
    """Label position per mapped feature: vertex mean of its main exterior ring."""
    main = distinct_features(features).select(
        "feature_id", "name", main_ring(exterior_rings("geometry")).alias("ring"))
    mapped = main.filter(F.size("ring") > 0).join(
        regions.select(F.col("region").alias("name"), "code"), on="name", how="inner")
    return mapped.select("feature_id", "code", vertex_mean(F.col("ring"), 0).alias("label_x"),
                         vertex_mean(F.col("ring"), 1).alias("label_y"))


def boundary_extent(features: DataFrame) -> DataFrame:
    """Bounding box of all exterior-ring positions and its middle latitude (one row)."""
    pts = features.select(F.flatten(exterior_rings("geometry")).alias("pts"))
    xs = F.transform("pts", lambda p: F.get(p, 0))
    ys = F.transform("pts", lambda p: F.get(p, 1))
    per = pts.select(F.array_min(xs).alias("lo_x"), F.array_max(xs).alias("hi_x"),
                     F.array_min(ys).alias("lo_y"), F.array_max(ys).alias("hi_y"))
    agg = per.agg(F.min("lo_x").alias("min_x"), F.max("hi_x").alias("max_x"),
                  F.min("lo_y").alias("min_y"), F.max("hi_y").alias("max_y"))
    return agg.withColumn("mid_lat", (F.col("min_y") + F.col("max_y")) / 2)


def boundary_issues(features: DataFrame, regions: DataFrame) -> DataFrame:
    """Features that cannot be mapped or drawn, one row per feature and issue."""
    known = regions.select(F.col("region").alias("name"), F.lit(True).alias("__known"))
    feats = distinct_features(features).join(known, on="name", how="left")
    rings = exterior_rings("geometry")
    open_ring = F.exists(rings, lambda r: (F.size(r) > 0)
                         & (F.get(r, 0) != F.get(r, F.size(r) - 1)))
    issues = F.array(
        F.when(F.col("name").isNull(), F.lit("no_name")),
        F.when(F.col("name").isNotNull() & F.col("__known").isNull(), F.lit("unknown_name")),
        F.when(F.col("geometry").isNull(), F.lit("no_geometry")),
        F.when(F.col("geometry").isNotNull() & (F.size(rings) == 0), F.lit("no_ring")),
        F.when(F.coalesce(open_ring, F.lit(False)), F.lit("open_ring")),
    )
    return (feats.select("feature_id", F.explode(issues).alias("issue"))
            .filter(F.col("issue").isNotNull()))


def feature_metric_join(features: DataFrame, regions: DataFrame, metrics: DataFrame,
                        metric: str, label: str = "name_en") -> DataFrame:
    """Every feature with its region code, metric, display name and 0-1 scale value.

    ``metrics`` is keyed by ``code``. The scale bounds are the smallest and
    largest non-NULL metric over ``metrics``; a constant metric scales to 0.0.
    """
    codes = regions.select(F.col("region").alias("name"), "code")
    feats = distinct_features(features).select("feature_id", "name").join(codes, on="name",
                                                                           how="left")
    m = metrics.select("code", F.col(metric).alias("metric"), F.col(label).alias("__label"))
    joined = feats.join(m, on="code", how="left")
    scaled = minmax_scale(joined, "metric", "scaled", reference=m)
    return scaled.select("feature_id", "name", "code",
                         F.coalesce(F.col("__label"), F.col("name")).alias("display_name"),
                         "metric", "scaled")


def feature_metrics(features: DataFrame, regions: DataFrame, reports: DataFrame, metrics: Iterable[str],
                    label: str = "name_en") -> DataFrame:
    """Every distinct feature once for each metric, with geometry: code, display name, value and 0-1 scale value.

    ``reports`` has one row per ``code`` with ``label`` and a column for each metric. The scale
    runs from the smallest to the largest value of the whole report.
    """
    metrics = list(metrics)
    bounds = reports.agg(*[f(m).alias(f"{m} {f.__name__}") for m in metrics for f in (F.min, F.max)])
    codes = regions.select(F.col("region").alias("name"), "code")
    wide = distinct_features(features).join(codes, "name", "left").join(reports, "code", "left")
    scaled = attach_row(wide, bounds).select(
        "feature_id", "name", "code", "geometry", F.coalesce(label, "name").alias("display_name"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"{m} min").alias("lo"),
                                     F.col(f"{m} max").alias("hi")) for m in metrics])).alias("m"))
    value, lo, hi = F.col("m.value"), F.col("m.lo"), F.col("m.hi")
    scale = F.when(value.isNull(), F.lit(None).cast("double")).when(hi == lo, 0.0).otherwise((value - lo) / (hi - lo))
    return scaled.select(F.col("m.metric").alias("metric"), "feature_id", "name", "code", "display_name",
                         value.alias("value"), scale.alias("scaled"), "geometry")
