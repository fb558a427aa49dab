"""Stream sources and idempotent batch sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidystats.operators.ingest import is_selected

BATCH_COLUMN = "stream_batch"


def stream_path(path: str) -> str:
    """A path the file stream source can list.

    The source lists folders or glob patterns; a single ``.parquet`` file is
    turned into a pattern that matches exactly that file.
    """
    p = path.rstrip("/")
    if p.endswith(".parquet"):
        return f"{p[:-1]}[{p[-1]}]"
    return p


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch so that replaying it replaces, never duplicates, its rows.

    Rows are tagged with the batch id, which is the last partition level;
    dynamic partition overwrite replaces only the partitions this batch
    writes. Rows are rebalanced by partition first, so a batch adds few files.
    """
    tagged = df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
    if partition_by:
        tagged = tagged.hint("rebalance", *map(F.col, partition_by))
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_COLUMN).parquet(path))


def complete_sheets(batch: DataFrame, state: str, batch_id: int, prefix: str) -> DataFrame:
    """Data-sheet rows of a micro-batch whose header has arrived, with those headers.

    A workbook's rows may come in several batches. Headers are kept under
    ``state`` for later batches, and rows that come before their header wait
    there. Replaying a batch writes the same state again.
    """
    spark, sheet = batch.sparkSession, ["source_path", "sheet"]
    waiting = read_batches(spark, f"{state}/waiting", batch.schema).filter(F.col(BATCH_COLUMN) == batch_id - 1)
    rows = batch.unionByName(waiting.drop(BATCH_COLUMN)).filter(is_selected("sheet", prefix))
    write_batch(rows.filter("row_no = 1"), f"{state}/headers", batch_id)
    headers = (read_batches(spark, f"{state}/headers", batch.schema).filter(F.col(BATCH_COLUMN) <= batch_id)
               .drop(BATCH_COLUMN))
    known = headers.select(*sheet).distinct()
    write_batch(rows.join(known, sheet, "left_anti").select(*batch.columns), f"{state}/waiting", batch_id)
    ready = rows.filter("row_no > 1").join(known, sheet, "left_semi")
    needed = headers.join(ready.select(*sheet).distinct(), sheet, "left_semi")
    return ready.unionByName(needed).select(*batch.columns)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str, output_mode: str = "append",
               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a foreachBatch handler and a checkpoint.

    With ``available_now`` the query processes everything that has arrived
    and stops; the next run resumes from the checkpoint.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything the idempotent sink holds at ``path``, with the batch column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], full)
        raise
