"""Declared-schema scans of the archive's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidystats.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` each."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least the default parallelism.

    A table stored as one unsplittable file is scanned by a single task,
    which then runs every row-level expression alone. When the scan yields
    fewer partitions than the cluster's default parallelism, the rows are
    redistributed round-robin (not by a key, so a heavily repeated key does
    not land in one task). A large input already has enough partitions and
    is returned unchanged.
    """
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) leave the plan as it is.
        return df
    if have >= want:
        return df
    return df.repartition(want)
