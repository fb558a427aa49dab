"""Document fingerprints: bottom-k sketches of word shingles.

A sketch keeps the k smallest distinct hashes of a text's shingles. The sketch of
two parts together is the k smallest of both sketches, so parts can be sketched
apart and merged. Two sketches estimate how alike the shingle sets are, how much
of one lies in the other, and one alone estimates how many distinct shingles
there are. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidystats.llm.texts import bind, id_and_text

#: Hashes are whole numbers below this.
HASHES = 1 << 32


def sketch(text: Column, words: int = 5, k: int = 128) -> Column:
    """The ``k`` smallest distinct hashes of the text's shingles, ascending.

    Words are parted by white space, and case counts. A text of fewer words than
    a shingle has is one shingle; one without words has an empty sketch.
    """
    def hashes(parts: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(parts) - words + 1, F.lit(1)))
        return F.transform(places, lambda at: F.xxhash64(F.slice(parts, at, words)).bitwiseAND(HASHES - 1))

    none = F.array().cast("array<bigint>")
    return bind(F.filter(F.split(text, r"\s+"), lambda word: word != ""),
                lambda parts: F.when(F.size(parts) > 0, _least(hashes(parts), k)).otherwise(none))


def _least(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = 128) -> Column:
    """The sketch of two parts together."""
    return _least(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of common shingles among all distinct shingles of both, 0 to 1.

    Two empty sketches are alike (1), an empty and another are not (0).
    """
    union = merge(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def distinct_shingles(a: Column, k: int = 128) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    full = (k - 1) * F.lit(float(HASHES)) / F.element_at(a, -1)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(full)


def containment(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1 if ``a`` has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def encoded(a: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def successors(rows: DataFrame, key: str) -> DataFrame:
    """For each row the next one by ascending ``key``, the first one after the last: ``row, next`` structs.

    Rows with the same key follow each other by their other columns, in the order given.
    Rows are range-partitioned and ordered within each part. The first row of
    each part, one for each task, closes the gap to the part before.
    """
    packed = rows.select(F.struct(key, *(c for c in rows.columns if c != key)).alias("row"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (packed.repartitionByRange(parts, "row")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    firsts = ranged.groupBy("part").agg(F.min("row").alias("first"))
    order = Window.partitionBy(F.lit(0)).orderBy("part")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("part", F.coalesce(F.lead("first").over(order), F.first("first").over(whole)).alias("after"))
    inside = F.lead("row").over(Window.partitionBy("part").orderBy("row"))
    return (ranged.withColumn("inside", inside).join(F.broadcast(after), "part")
            .select("row", F.coalesce("inside", "after").alias("next")))


def edited_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document, an edited copy and the next document's sketch: ``doc_id, text, edited, next_sketch``.

    In ``edited`` the last half of the characters (rounded down) is replaced by as
    many from the start of the next document by id, or all it has. The first
    document comes after the last. Every row gives one row: those without an id come
    first, and those that repeat an id follow each other by a hash of the text. NULL
    texts count as empty.
    """
    rows = id_and_text(docs, id_col, text_col).select(
        F.coalesce("id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("version"), "text")
    order = successors(rows.select("id", "version", F.length("text").alias("n")), "id")
    # The order holds every row, so each text is needed only once.
    texts = rows.dropDuplicates(["id", "version"])
    wanted = order.select(F.col("next.id").alias("sender"), F.col("next.version").alias("sender_version"),
                          F.col("row.id").alias("receiver"), F.col("row.version").alias("receiver_version"),
                          F.floor(F.col("row.n") / 2).cast("int").alias("half"))
    # A document sends its neighbour only the characters that the edit needs, and its sketch.
    sent = (texts.join(wanted, (F.col("id") == F.col("sender")) & (F.col("version") == F.col("sender_version")))
            .select("receiver", "receiver_version", "half", F.substring(F.col("text"), F.lit(1), F.col("half")).alias("start"),
                    sketch(F.col("text")).alias("next_sketch")))
    return (texts.join(sent, (F.col("id") == F.col("receiver")) & (F.col("version") == F.col("receiver_version")))
            .select(F.nullif("id", F.lit(-(1 << 63))).alias("doc_id"), "text",
                    F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - F.col("half")), "start")
                    .alias("edited"), "next_sketch"))
