"""GeoJSON boundary files to one row per feature, and back.

Each file is a FeatureCollection. Spark's JSON reader parses the files in
parallel (one file per task, since a JSON document cannot be split). The
geometry is declared as text so Polygon and MultiPolygon coordinates, which
nest to different depths, survive unchanged; ``tidystats.operators.geo``
parses them per type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("geometry", T.StringType()),
    ]))),
])


def boundary_files(spark: SparkSession, paths: str | list[str], glob: str = "*.geojson",
                   root: str | None = None) -> DataFrame:
    """Features of every GeoJSON file under ``paths``.

    Columns follow the boundaries table: ``feature_id`` (a stable id from the
    file path and the feature's position in it), ``source_file`` (relative
    to ``root`` when given), ``name`` (``properties.name``) and ``geometry``
    (GeoJSON text, NULL for a null geometry).
    """
    raw = (spark.read.schema(COLLECTION).option("multiLine", True)
           .option("pathGlobFilter", glob).option("recursiveFileLookup", True).json(paths)
           .select(F.col("_metadata.file_path").alias("path"), "features"))
    path = F.col("path")
    if root:
        prefix = root.rstrip("/") + "/"
        path = F.regexp_replace(path, "^(file:)?(//)?" + _quote(prefix), "")
    features = raw.select(path.alias("source_file"),
                          F.posexplode("features").alias("feature_no", "f"))
    return features.select(
        F.xxhash64("source_file", "feature_no").alias("feature_id"),
        "source_file",
        F.col("f.properties.name").alias("name"),
        F.when(F.col("f.geometry") != "null", F.col("f.geometry")).alias("geometry"),
    )


def _quote(text: str) -> str:
    return re.escape(text)


def write_collections(features: DataFrame, path: str, by: str, order: str, properties: dict[str, Column]) -> None:
    """Write one GeoJSON feature collection for each value of ``by``, replacing those at ``path``.

    ``features`` has ``geometry`` as GeoJSON text, which is written unchanged (NULL as
    null). Each collection is one file in the folder ``by=value``, with the features
    by ``order``. A task streams the lines of a collection and never holds it whole.
    """
    body = F.to_json(F.struct(*[value.alias(name) for name, value in properties.items()]), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","properties":'), body, F.lit(',"geometry":'), F.coalesce("geometry", F.lit("null")), F.lit("}"))
    lines = features.select(by, F.lit(1).alias("part"), F.col(order).alias("place"), feature.alias("value"))
    ends = features.select(by).distinct().select(by, F.explode(F.expr(
        """array(struct(0 AS part, '{"type":"FeatureCollection","features":[' AS value), struct(2 AS part, ']}' AS value))""")).alias("end")
        ).select(by, "end.part", F.lit(None).cast(features.schema[order].dataType).alias("place"), "end.value")
    number = F.row_number().over(Window.partitionBy(by).orderBy("part", "place"))
    joined = F.when((F.col("part") == 1) & (number > 2), F.concat(F.lit(","), F.col("value"))).otherwise(F.col("value"))
    (lines.unionByName(ends).select(by, "part", "place", joined.alias("value")).sortWithinPartitions(by, "part", "place")
     .select(by, "value").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(by).text(path))
