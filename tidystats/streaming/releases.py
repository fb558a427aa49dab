"""Weekly arrivals of releases as the catalogue streams in.

Rows may arrive in any order and none is dropped for lateness: the stream has
no watermark, so a delivery that arrives long after its week still updates
that week. A delivery is a distinct (workbook, arrival time); the stateful
aggregation keeps, per arrival week and workbook, the set of arrival times
and whether any of them was late. Each micro-batch emits the keys it changed
(update mode); the weekly figures are read from the latest state of every
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystats.operators.versions import DAY_MICROS
from tidystats.schemas import RELEASES
from tidystats.streaming.common import BATCH_COLUMN, read_batches, run_stream, stream_source, write_batch

WEEK_STATE = T.StructType([
    T.StructField("week_start", T.TimestampNTZType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("late", T.BooleanType()),
])


def week_start(ts) -> F.Column:
    """Monday 00:00 of the week containing ``ts`` (no time zone involved)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(c)
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return monday.cast("timestamp_ntz")


def weekly_release_arrivals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            late_days: float = 30.0, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Stream the release catalogue from ``source``; keep per-week delivery state."""
    rows = stream_source(spark, source, RELEASES, max_files_per_trigger)
    delay = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("received_at"))
    arrivals = (rows.filter(F.col("received_at").isNotNull())
                .select("source_path", "received_at",
                        week_start("received_at").alias("week_start"),
                        (delay.cast("double") / float(DAY_MICROS) > late_days).alias("late")))
    state = arrivals.groupBy("week_start", "source_path").agg(
        F.size(F.collect_set("received_at")).cast("long").alias("deliveries"),
        F.max("late").alias("late"))
    out = out_dir.rstrip("/")

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return run_stream(state, emit, checkpoint, output_mode="update", available_now=available_now)


def weekly_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deliveries, files and late files per arrival week from the latest state."""
    updates = read_batches(spark, out_dir, WEEK_STATE)
    latest = updates.groupBy("week_start", "source_path").agg(
        F.max_by(F.struct("deliveries", "late"), F.col(BATCH_COLUMN)).alias("s"))
    return latest.groupBy("week_start").agg(
        F.sum("s.deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("s.late")).alias("late_files"))
