"""Release versions: which workbook states a fact, and which statement is current.

The same fact is restated by several releases, sometimes with revised values,
and a release may be delivered more than once. The catalogue of releases
gives each workbook an edition and a publication time; these operators pick
the current statement of every fact, compare editions and clean the
catalogue.

Winners are chosen with ``max`` over an ordering struct instead of ranking every
version with a window. Rows are moved to their fact key first: combining them
before would sort each input split whole, and most facts have few versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystats.operators.relate import broadcast_if_small
from tidystats.schemas import FACT_KEY

DAY_MICROS = 86_400_000_000

# Largest number of workbooks whose catalogue entry (path and edition or
# publication time, about 100 bytes) is broadcast to the fact scans that look
# it up; beyond it the facts are shuffled by workbook path.
CATALOGUE_BROADCAST_ROWS = 2_000_000


def source_editions(releases: DataFrame) -> DataFrame:
    """``(source_path, edition)``: the smallest edition listed for each workbook.

    One row per workbook, marked for broadcast after a count shows it within
    ``CATALOGUE_BROADCAST_ROWS``, so the facts joining it are not shuffled.
    """
    per_source = releases.groupBy("source_path").agg(F.min("edition").alias("edition"))
    return broadcast_if_small(per_source, CATALOGUE_BROADCAST_ROWS)


def source_published(releases: DataFrame) -> DataFrame:
    """``(source_path, published_at)``: the earliest publication time of each workbook.

    Broadcast within the same bound as :func:`source_editions`.
    """
    per_source = releases.groupBy("source_path").agg(F.min("published_at").alias("published_at"))
    return broadcast_if_small(per_source, CATALOGUE_BROADCAST_ROWS)


def release_arrivals(releases: DataFrame, late_days: float = 30.0) -> DataFrame:
    """One row per workbook: edition, publication, first arrival, deliveries, delay, late."""
    agg = releases.groupBy("source_path").agg(
        F.min("edition").alias("edition"),
        F.min("published_at").alias("published_at"),
        F.min("received_at").alias("first_received_at"),
        F.count_distinct("received_at").alias("deliveries"),
    )
    delay = (F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("first_received_at"))
             .cast("double") / float(DAY_MICROS))
    return agg.select("source_path", "edition", "published_at", "first_received_at",
                      "deliveries", delay.alias("delay_days"),
                      (delay > late_days).alias("late"))


def current_facts(facts: DataFrame, published: DataFrame,
                  key: Sequence[str] = FACT_KEY, dealt_by: Sequence[str] | None = None) -> DataFrame:
    """The current statement of every fact key.

    The statement comes from the workbook with the latest publication time
    (unlisted workbooks lose to any listed one; ties go to the greatest path);
    within it the largest value wins (NULL lowest), then the smallest row
    number. ``published`` is ``(source_path, published_at)`` with one row per
    path. Facts that no newer release restates keep their only version. Rows are
    dealt over tasks by ``dealt_by``, some columns of the key (default: all).
    """
    tagged = (facts.join(published, on="source_path", how="left")
              .select(*key, "published_at", "source_path", "value", "value_flag", "row_no").repartition(*(dealt_by or key)))
    order = F.struct(
        F.col("published_at"),
        F.col("source_path"),
        F.col("value"),
        (-F.col("row_no")).alias("neg_row_no"),
        F.col("value_flag"),
        F.col("row_no"),
    )
    best = tagged.groupBy(*key).agg(F.max(order).alias("__best"))
    return best.select(*key,
                       F.col("__best.value").alias("value"),
                       F.col("__best.value_flag").alias("value_flag"),
                       F.col("__best.source_path").alias("source_path"),
                       F.col("__best.row_no").alias("row_no"),
                       F.col("__best.published_at").alias("published_at"))


def workbook_facts(facts: DataFrame, key: Sequence[str] = FACT_KEY) -> DataFrame:
    """What each workbook states for every fact key, by the rule of :func:`current_facts` within a workbook.

    It does not depend on the release catalogue, so it stays valid when a
    workbook is listed or published anew later.
    """
    order = F.struct("value", (-F.col("row_no")).alias("neg_row_no"), "value_flag", "row_no")
    best = facts.groupBy(*key, "source_path").agg(F.max(order).alias("__best"))
    return best.select(*key, "__best.value", "__best.value_flag", "source_path", "__best.row_no")


def release_upsert(facts: DataFrame, releases: DataFrame,
                   key: Sequence[str] = FACT_KEY) -> DataFrame:
    """Merge restated facts so each key keeps its most recently published version."""
    return current_facts(facts, source_published(releases), key)


def edition_revisions(facts: DataFrame, releases: DataFrame,
                      key: Sequence[str] = FACT_KEY) -> DataFrame:
    """Per fact key and edition: the value, the previous edition's value and the revision.

    Rows of workbooks missing from the catalogue are ignored. Rows are moved once, to
    their fact key. The window runs per fact key over its editions only, a group
    bounded by the number of editions.
    """
    editions = source_editions(releases)
    tagged = facts.join(editions, on="source_path", how="inner").select(*key, "edition", "value").repartition(*key)
    per_edition = tagged.groupBy(*key, "edition").agg(F.max("value").alias("value"))
    w = Window.partitionBy(*key).orderBy("edition")
    with_prev = per_edition.select(
        *key, "edition", "value",
        F.lag("edition").over(w).alias("prev_edition"),
        F.lag("value").over(w).alias("prev_value"))
    return with_prev.withColumn("revision", F.col("value") - F.col("prev_value"))
