"""Continuous merge of arriving workbooks into the current fact set.

The current statement of a fact is the one from the most recently published
workbook (then the largest value, then the smallest row number). That choice
is a maximum over an ordering, which is associative, commutative and
idempotent: merging batch winners in any order, or merging a batch twice,
gives the same result. Each micro-batch therefore stores only its own
winners, tagged with the batch id; the current facts are the winners over the
starting facts and every stored batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystats.operators.ingest import tidy_observations
from tidystats.operators.versions import current_facts, source_published, workbook_facts
from tidystats.plans.spec import ARCHIVE_SHEET_PREFIX
from tidystats.schemas import FACT_KEY, SHEET_ROWS
from tidystats.sources.tables import spread
from tidystats.streaming.common import (BATCH_COLUMN, complete_sheets, read_batches, run_stream, stream_source,
                                        write_batch)

MERGE_COLUMNS = [*FACT_KEY, "value", "value_flag", "source_path", "row_no"]

WINNERS = T.StructType([
    T.StructField("table_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("dimension_1", T.StringType()),
    T.StructField("dimension_2", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_flag", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
])


def streaming_fact_merge(spark: SparkSession, source: str, releases: DataFrame, store_dir: str,
                         checkpoint: str, prefix: str = ARCHIVE_SHEET_PREFIX,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Stream workbook rows from ``source``; store what each workbook states per fact key."""
    rows = stream_source(spark, source, SHEET_ROWS, max_files_per_trigger)
    out = f"{store_dir.rstrip('/')}/changes"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = complete_sheets(spread(batch), f"{checkpoint.rstrip('/')}-sheets", batch_id, prefix)
        # One row for each workbook: which of them counts is decided on reading, by the catalogue of that day.
        write_batch(workbook_facts(tidy_observations(rows, prefix)).select(*MERGE_COLUMNS), out, batch_id,
                    ("table_code",))

    return run_stream(rows, merge, checkpoint, available_now=available_now)


def merged_facts(spark: SparkSession, base: DataFrame, releases: DataFrame,
                 store_dir: str, after_batch: int | None = None) -> DataFrame:
    """Current facts over the starting facts and every merged batch.

    With ``after_batch`` only later batches are merged (the base already
    holds the earlier ones, see :func:`compact`).
    """
    changes = read_batches(spark, f"{store_dir.rstrip('/')}/changes", WINNERS)
    if after_batch is not None:
        changes = changes.filter(F.col(BATCH_COLUMN) > after_batch)
    everything = base.select(*MERGE_COLUMNS).unionByName(changes.select(*MERGE_COLUMNS))
    return current_facts(everything, source_published(releases))


def compact(spark: SparkSession, base: DataFrame, releases: DataFrame, store_dir: str,
            out_path: str) -> int:
    """Write the current facts as a new base table at ``out_path``; return the last merged batch.

    Reading then merges only the compacted base and batches after the
    returned one (``merged_facts(..., after_batch=...)``), so the work of a
    read stays bounded as batches accumulate. The old batches are left in
    place; the caller removes them once readers use the new base.
    """
    changes = read_batches(spark, f"{store_dir.rstrip('/')}/changes", WINNERS)
    last = changes.agg(F.max(BATCH_COLUMN)).first()[0]
    current = merged_facts(spark, base, releases, store_dir)
    (current.select(*MERGE_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("table_code").parquet(out_path))
    return -1 if last is None else int(last)
