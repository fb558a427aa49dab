"""Benchmark passages inside documents, found by winnowing.

Of every window of word k-grams the one with the least hash is kept as a
fingerprint. Documents and benchmark items that share a long enough span of words
then share a fingerprint at the same place of it, so joining the fingerprints
misses none. Each hit is extended to the whole window that its fingerprint stands for,
and the windows are compared. Everything runs as DataFrame functions on the executors.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystats.llm.texts import bind, id_and_text, text_column

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Low bits of a fingerprint that hold its place. A text of at most 2 GB has fewer words.
_PLACE_BITS = 30


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters and digits, with A-Z in lower case."""
    def lowered(word: Column) -> Column:
        # Only ASCII words may go through lower(), which would change other letters too.
        return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
            F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))

    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lowered)


def window_marks(words: Column, span: int) -> Column:
    """The fingerprint of every run of ``span`` words, in order.

    It holds the hash of a k-gram above the k-gram's place in the text, so the least of
    a window is the leftmost on equal hashes.
    """
    gram = span // 2 or 1
    window = span - gram + 1
    marked = F.transform(
        F.sequence(F.lit(1), F.size(words) - gram + 1),
        lambda at: F.shiftleft(F.xxhash64(F.slice(words, at, gram)), _PLACE_BITS).bitwiseOR(at.cast("long")))
    least = bind(marked, lambda held: F.transform(F.sequence(F.lit(1), F.size(held) - window + 1),
                                                  lambda at: F.array_min(F.slice(held, at, window))))
    return F.when(F.size(words) >= span, least).otherwise(F.array().cast("array<bigint>"))


def _hash(mark: Column) -> Column:
    return F.shiftright(mark, _PLACE_BITS)


def _place(mark: Column) -> Column:
    return mark.bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")


def _digest(words: Column, start: Column, span: Column) -> Column:
    """128 bits that stand for ``span`` words; words hold no spaces."""
    return F.unhex(F.md5(F.array_join(F.slice(words, start, span), " ")))


def _windows(items: DataFrame, span: int) -> DataFrame:
    """Every different window of the items: ``item, span, hash, offset, digest``.

    ``offset`` is how far into the window its fingerprint's k-gram begins. A word that an
    item repeats many times gives one row.
    """
    return (items.where(F.col("window") == span)
            .select("item", "words", F.posexplode(window_marks(F.col("words"), span)).alias("before", "mark"))
            .select("item", F.lit(span).alias("span"), _hash(F.col("mark")).alias("hash"),
                    (_place(F.col("mark")) - F.col("before") - 1).alias("offset"),
                    _digest(F.col("words"), F.col("before") + 1, F.lit(span)).alias("digest")).distinct())


def _words_in(hits: Column) -> Column:
    """How many words lie in any of the hits."""
    ranges = F.array_sort(F.transform(hits, lambda hit: F.struct(
        hit["start"].alias("start"), (hit["start"] + hit["span"]).alias("end"))))
    return F.aggregate(
        ranges, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda held, range: F.struct(
            F.greatest(held["end"], range["end"]).alias("end"),
            (held["n"] + F.greatest(range["end"] - F.greatest(held["end"], range["start"]), F.lit(0))).alias("n")),
        lambda held: held["n"].cast("long"))


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10, block_windows: int = 1_000_000,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Words of each document inside benchmark passages: ``doc_id, n_words, n_hit, items``.

    A word is hit if it lies in an occurrence of any ``span`` consecutive words
    of an item. An item of fewer words is one window; one without words is
    ignored. ``items`` lists the ids (as sorted strings, each once) of items
    with an occurrence; items without an id only count as hits. NULL and empty texts have no words and no hits. Rows
    that repeat an id are counted as one document, with the words of all of
    them. Other columns are ignored.

    The windows of the benchmark, some hundred bytes each, are sent to the executors in
    blocks of about ``block_windows``, each block compared with all documents. The time
    for a text grows with its length and the number of items that share its passages.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("id", F.coalesce("id", F.lit(-(1 << 63))))
    items = (benchmark.select(benchmark[item_col].cast("string").alias("item"),
                              words_of(text_column(benchmark, item_text_col)).alias("words"))
             .where(F.size("words") > 0).withColumn("window", F.least(F.size("words"), F.lit(span)))
             .checkpoint())
    lengths = sorted(row["window"] for row in items.select("window").distinct().collect())
    marked = (texts.select("id", words_of(F.col("text")).alias("words"))
              .select("id", F.size("words").cast("long").alias("n_words"),
                      *[F.array_distinct(window_marks(F.col("words"), length)).alias(f"marks_{length}")
                        for length in lengths]).checkpoint())
    found = marked.select("id", F.lit(None).cast("struct<item:string,span:int,start:int,digest:binary>").alias("hit")).limit(0)
    for length in lengths:
        windows = _windows(items, length).checkpoint()
        blocks = ceil(windows.count() / block_windows)
        marks = (marked.select("id", F.explode(f"marks_{length}").alias("mark"))
                 .select("id", _hash(F.col("mark")).alias("hash"), _place(F.col("mark")).alias("at")))
        for block in range(blocks):
            some = windows.where(F.pmod(F.xxhash64("item", "digest"), F.lit(blocks)) == block)
            found = found.union(marks.join(F.broadcast(some), "hash").where("at > offset").select(
                "id", F.struct("item", "span", (F.col("at") - F.col("offset")).alias("start"), "digest").alias("hit")))
    # Hits are extended in the text itself, which only documents with hits need again.
    hits = found.groupBy("id").agg(F.collect_list("hit").alias("hits"))
    extended = texts.join(hits, "id").select("id", bind(words_of(F.col("text")), lambda words: F.filter(
        "hits", lambda hit: _digest(words, hit["start"], hit["span"]) == hit["digest"])).alias("hits"))
    named = F.array_distinct(F.filter("hits", lambda hit: hit["item"].isNotNull())["item"])
    by_doc = (extended.select("id", _words_in(F.col("hits")).alias("n_hit"), named.alias("items"))
              .groupBy("id").agg(F.sum("n_hit").alias("n_hit"),
                                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return (marked.groupBy("id").agg(F.sum("n_words").alias("n_words")).join(by_doc, "id", "left")
            .select(F.nullif("id", F.lit(-(1 << 63))).alias("doc_id"), "n_words",
                    F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
