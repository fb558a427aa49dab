"""Report files: CSV results and nested JSON findings, and their readers.

A result is written as a folder of CSV parts with one header row per part,
no index column, NULL as an empty field and empty text as ``""``; reading it back with the
declared schema gives the same rows with numbers as numbers. Findings are
written as nested JSON objects with NULL fields kept. Reading a path that
does not exist gives an empty table with the declared columns, so a front
end can start before the first export.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


# Quotes are doubled, and white space stays.
_CSV = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_EMPTY = "\ufdd0"  # a character that no text has; the reader gives it for "", which it could not tell from NULL


def result_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV with a header, replacing an earlier copy."""
    df.write.mode("overwrite").options(**_CSV).csv(path)


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV result with its declared schema; a missing path reads as empty."""
    try:
        df = spark.read.schema(schema).options(**_CSV, emptyValue=_EMPTY).option("mode", "FAILFAST").csv(path)
        texts = {f.name for f in schema if isinstance(f.dataType, T.StringType)}
        return df.select(*[F.when(df[c] == _EMPTY, "").otherwise(df[c]).alias(c) if c in texts else df[c] for c in df.columns])
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


# How the flat findings row nests into topics when written as JSON: topic -> findings columns, which keep their names.
FINDINGS_TOPICS = {
    "years": ["first_year", "last_year"],
    "national": ["hospitals_first", "hospitals_last", "hospitals_pct_change", "beds_first", "beds_last", "beds_pct_change",
                 "cases_first", "cases_last", "cases_pct_change", "los_first", "los_last", "occupancy_first", "occupancy_last"],
    "bed_rates": ["highest_region", "highest_value", "lowest_region", "lowest_value", "disparity_ratio", "mean_rate"],
    "staffing": ["leanest_region", "leanest_beds_per_nurse_fte", "richest_region", "richest_beds_per_nurse_fte"],
}


def nest_findings(flat: DataFrame) -> DataFrame:
    """The flat findings row grouped into one struct per topic."""
    return flat.select(*[
        F.struct(*columns).alias(topic) for topic, columns in FINDINGS_TOPICS.items()])


def nested_findings_schema(flat_schema: T.StructType) -> T.StructType:
    """Declared schema of the nested findings file, from the flat findings schema."""
    types = {f.name: f.dataType for f in flat_schema.fields}
    return T.StructType([
        T.StructField(topic, T.StructType([T.StructField(name, types[name]) for name in columns]))
        for topic, columns in FINDINGS_TOPICS.items()])


def flatten_findings(nested: DataFrame) -> DataFrame:
    """Nested findings back to the flat findings columns."""
    return nested.select(*[F.col(f"{topic}.{name}") for topic, columns in FINDINGS_TOPICS.items() for name in columns])


def findings_json(flat: DataFrame, path: str) -> None:
    """Write findings as nested JSON keeping NULL fields, replacing an earlier copy."""
    nest_findings(flat).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_findings_json(spark: SparkSession, path: str, flat_schema: T.StructType) -> DataFrame:
    """Read nested findings with a declared schema, flattened; missing path reads as empty."""
    schema = nested_findings_schema(flat_schema)
    try:
        df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
        df.schema
        return flatten_findings(df)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], flat_schema)
        raise
