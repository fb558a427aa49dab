"""Merging new workbooks into the stored current facts, one new version for each merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystats.operators.versions import current_facts
from tidystats.schemas import FACT_KEY, FACTS
from tidystats.session import work_dir
from tidystats.sources.store import VersionedStore

#: What the store keeps of each fact: its key and the statement that holds.
CURRENT_FACTS = T.StructType([FACTS[name] for name in [*FACT_KEY, "value", "value_flag", "source_path", "row_no"]])


#: Parts that the facts of one table code are dealt into, so that several tasks share a large one.
PIECES = 16
LAYOUT = ["table_code", "piece"]


def with_piece(facts: DataFrame) -> DataFrame:
    """``facts`` with the part of their table code that they belong to, the same for all statements of a fact."""
    return facts.withColumn("piece", F.pmod(F.xxhash64(*FACT_KEY), F.lit(PIECES)))


def facts_by_table(facts: DataFrame, published: DataFrame) -> DataFrame:
    """The current facts, dealt over tasks by table code, so that storing them gives few files."""
    return current_facts(with_piece(facts), published, [*FACT_KEY, "piece"], LAYOUT).select(*CURRENT_FACTS.names)


def _compared(stored: DataFrame, arrived: DataFrame, published: DataFrame) -> DataFrame:
    """Each fact as it holds after the merge, with ``inserted``, ``replaced`` and ``revised``.

    The order is that of :func:`current_facts`; of equal standing, the stored statement stays.
    """
    both = (stored.withColumn("held", F.lit(True)).unionByName(arrived.select(*CURRENT_FACTS.names).withColumn("held", F.lit(False)))
            .join(published, "source_path", "left"))
    order = F.struct("published_at", "source_path", "value", (-F.col("row_no")).alias("above"), "held", "value_flag", "row_no")
    found = with_piece(both).repartition(*LAYOUT).groupBy(*FACT_KEY, "piece").agg(
        F.max(order).alias("best"), F.max(F.when(F.col("held"), F.struct("value", "value_flag"))).alias("old"))
    inserted = F.col("old").isNull()
    replaced = ~inserted & ~F.col("best.held")
    same = F.col("best.value").eqNullSafe(F.col("old.value")) & F.col("best.value_flag").eqNullSafe(F.col("old.value_flag"))
    return found.select(*FACT_KEY, "best.value", "best.value_flag", "best.source_path", "best.row_no",
                        inserted.alias("inserted"), replaced.alias("replaced"), (replaced & ~same).alias("revised"))


def merge_facts(store: VersionedStore, arrived: DataFrame, published: DataFrame) -> DataFrame:
    """Merge ``arrived`` facts into the store; what changed for each table code.

    A newer statement replaces the stored one, and equal standing leaves it. Only the
    table codes that change are rewritten. ``published`` is ``(source_path, published_at)``.
    Returns ``table_code, n_before, n_after, inserted, replaced, revised, rewritten``.
    Merging the same facts again changes nothing and makes no version.
    """
    spark, before = store.spark, store.version()
    stored = store.read(before)
    # Kept in the shared folder: they are compared with the stored facts first, and then merged into them.
    path = f"{work_dir(spark, 'merge_facts')}/arrived"
    arrived.select(*CURRENT_FACTS.names).write.parquet(path)
    arrived = spark.read.schema(CURRENT_FACTS).parquet(path)
    codes = [row[0] for row in arrived.select("table_code").distinct().collect()]
    merged = _compared(stored.where(F.col("table_code").isin(codes)), arrived, published)
    # One row for each table code.
    changed = merged.groupBy("table_code").agg(*[F.count_if(c).alias(c) for c in ("inserted", "replaced", "revised")]).collect()
    touched = [row["table_code"] for row in changed if row["inserted"] + row["replaced"] > 0]
    if touched:
        store.replace(merged.where(F.col("table_code").isin(touched)), touched)
    counts = spark.createDataFrame(changed, "table_code string, inserted long, replaced long, revised long")
    sizes = stored.groupBy("table_code").agg(F.count(F.lit(1)).alias("n_before"))
    return (sizes.join(counts, "table_code", "full").fillna(0)
            .select("table_code", "n_before", (F.col("n_before") + F.col("inserted")).alias("n_after"), "inserted", "replaced", "revised",
                    (F.col("inserted") + F.col("replaced") > 0).alias("rewritten")))
