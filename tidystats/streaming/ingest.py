"""Incremental load of arriving workbooks into the stored fact table.

Workbook rows land as Parquet files, each workbook whole in one file. Every
micro-batch decodes its workbooks with the same rules as the batch load
(header alignment within the batch, cell decoding, blank regions dropped),
appends the fact rows to the store partitioned by table code and records
per-workbook load counts. Replaying a batch after a failure rewrites that
batch's partitions only, so the store never loses or repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystats.operators.ingest import tidy_observations
from tidystats.plans.spec import ARCHIVE_SHEET_PREFIX
from tidystats.schemas import FACT_COLUMNS, FACTS, SHEET_ROWS
from tidystats.sources.dimension import dimension_load
from tidystats.sources.facts import dimension_store
from tidystats.sources.tables import spread
from tidystats.streaming.common import (BATCH_COLUMN, complete_sheets, read_batches, run_stream, stream_source,
                                        write_batch)

LOAD_COUNTS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("numeric_rows", T.LongType()),
    T.StructField("flagged_rows", T.LongType()),
])


def workbook_counts(facts: DataFrame) -> DataFrame:
    """Loaded, numeric and flagged rows per workbook."""
    agg = facts.groupBy("source_path").agg(F.count(F.lit(1)).alias("total_rows"),
                                           F.count("value").alias("numeric_rows"))
    return agg.withColumn("flagged_rows", F.col("total_rows") - F.col("numeric_rows"))


def incremental_ingest(spark: SparkSession, source: str, regions_path: str, store_dir: str,
                       checkpoint: str, prefix: str = ARCHIVE_SHEET_PREFIX,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Stream workbook rows from ``source`` into ``store_dir``.

    ``store_dir`` receives ``facts/`` (partitioned by table code, then batch),
    ``load_counts/`` (per workbook and batch) and ``regions/`` (the validated
    dimension). Returns the streaming query.
    """
    store = store_dir.rstrip("/")
    dimension_store(dimension_load(spark, regions_path), f"{store}/regions")
    rows = stream_source(spark, source, SHEET_ROWS, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        arrived = complete_sheets(spread(batch), f"{checkpoint.rstrip('/')}-sheets", batch_id, prefix)
        facts = tidy_observations(arrived, prefix)
        write_batch(facts, f"{store}/facts", batch_id, ("table_code",))
        # Counted from the batch just written (its partitions only), so a
        # large batch is decoded once and never held in executor memory.
        written = read_batches(spark, f"{store}/facts", FACTS).filter(
            F.col(BATCH_COLUMN) == batch_id)
        write_batch(workbook_counts(written), f"{store}/load_counts", batch_id)

    return run_stream(rows, load, checkpoint, available_now=available_now)


def stored_facts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The fact rows the incremental load has stored so far."""
    return read_batches(spark, f"{store_dir.rstrip('/')}/facts", FACTS).select(*FACT_COLUMNS)


def arrival_load_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        prefix: str = ARCHIVE_SHEET_PREFIX, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Stream per-workbook load counts of arriving workbook rows into ``out_dir``."""
    out = out_dir.rstrip("/")
    rows = stream_source(spark, source, SHEET_ROWS, max_files_per_trigger)

    def count(batch: DataFrame, batch_id: int) -> None:
        arrived = complete_sheets(spread(batch), f"{checkpoint.rstrip('/')}-sheets", batch_id, prefix)
        write_batch(workbook_counts(tidy_observations(arrived, prefix)), out, batch_id)

    return run_stream(rows, count, checkpoint, available_now=available_now)


def load_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per-workbook counts accumulated by the streaming load."""
    batches = read_batches(spark, path, LOAD_COUNTS)
    return batches.groupBy("source_path").agg(
        F.sum("total_rows").alias("total_rows"), F.sum("numeric_rows").alias("numeric_rows"),
        F.sum("flagged_rows").alias("flagged_rows"))
