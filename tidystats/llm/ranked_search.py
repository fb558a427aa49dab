"""Ranked lexical search of many queries (items) over all documents, by pipelined term partitioning.

The tasks that read documents invert them in blocks: one row per block and term,
with the places and frequencies of the term in the block. Terms belong to owners
by their weight, the rarest terms to the first owner. Bundles of items pass the
owners one after another. At each stage a bundle meets the owner's postings of
one block, adds what they contribute to its sparse accumulators (one integer score
per item and document), and moves on. Before it does, it drops the documents that
not even the largest possible rest could lift among the best of their block. This
loses no result, and keeps what is shuffled between the stages small.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystats.llm.texts import map_slices, text_column
from tidystats.session import work_dir

# Bytes as terms see them: ASCII letters (A-Z in lower case), digits and all other than ASCII stay, the rest parts terms.
_PLAIN = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # the same for Spark

#: Bits of the filter of query terms that the tasks receive, whatever the number of terms.
FILTER_BITS = 1 << 22

#: Least weight of the terms of every owner but the last: terms in under 1 of 50 documents, and in under 1 of 5.
OWNERS = (4000, 1600)

#: No document scores more than this for each unit of a term's weight.
_MOST = 1_000_000

_INDEX = "block string, term string, places binary, counts binary, docs long, words long"
_CARRIED = "bundle long, block string, item string, rest long, places binary, scores binary"


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts one after another, and how many each text has."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(_PLAIN[raw].tobytes()))
    words = pc.ascii_split_whitespace(plain)
    real = np.asarray(pc.binary_length(words.values)) > 0
    before = np.concatenate([[0], np.cumsum(real)])
    return words.values.filter(pa.array(real)), np.diff(before[np.asarray(words.offsets)])


def _filter_of(terms: DataFrame) -> np.ndarray:
    """Which places a term's hash may take in a bit field of fixed size: true where a query term does."""
    place = F.pmod(F.xxhash64("term"), F.lit(FILTER_BITS)) + 1  # buckets and places count from 1
    parts = (terms.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    held = np.zeros((FILTER_BITS >> 15, 1 << 15), bool)
    for row in parts:
        held[row["part"] - 1] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return held.ravel()


def _invert(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Postings by block and term, and for each block a row with the empty term: ids and lengths of its documents."""
    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        flat, lengths = terms_of(part["text"])
        ids = np.asarray(part["id"], np.int64)
        rows = [("", ids.tobytes(), lengths.astype(np.int64).tobytes(), int((lengths > 0).sum()), len(flat))]
        coded = flat.dictionary_encode()
        hashes = np.array([xxhash.xxh64_intdigest(term, 42) % FILTER_BITS for term in coded.dictionary.to_pylist()], np.int64)
        known = np.flatnonzero(wanted[hashes])
        number = np.full(len(hashes), -1, np.int64)
        number[known] = np.arange(len(known))
        numbers = number[np.asarray(coded.indices)]
        owners = np.repeat(np.arange(len(lengths)), lengths)
        found, counts = np.unique((numbers * len(lengths) + owners)[numbers >= 0], return_counts=True)
        ends = np.searchsorted(found, np.arange(len(known) + 1) * len(lengths))
        places, counts = (found % len(lengths)).astype(np.uint32), counts.astype(np.uint32)
        names = coded.dictionary.take(pa.array(known)).to_pylist()
        rows += [(name, places[a:b].tobytes(), counts[a:b].tobytes(), int(b - a), 0)
                 for name, a, b in zip(names, ends, ends[1:])]
        return pa.RecordBatch.from_pylist([dict(zip(("term", "places", "counts", "docs", "words"), row, strict=True), block=block)
                                           for block in [uuid.uuid4().hex] for row in rows], schema)

    schema = pa.schema([("block", pa.string()), ("term", pa.string()), ("places", pa.binary()), ("counts", pa.binary()),
                        ("docs", pa.int64()), ("words", pa.int64())])
    return map_slices(docs, step, _INDEX)


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores above 0, equal ones by ascending id."""
    near = np.flatnonzero(scores >= max(1, _least_of_best(scores, top)))
    return near[np.lexsort((ids[near], -scores[near]))][:top]


def _least_of_best(scores: np.ndarray, top: int) -> int:
    return int(np.partition(scores, len(scores) - top)[len(scores) - top]) if len(scores) > top else 0


def _stage(n_docs: int, n_words: int, top: int, last: bool):
    """What one owner does with a bundle and a block: add its postings to the scores that the bundle carries."""
    def step(carried: pa.Table, postings: pa.Table) -> pa.Table:
        rows = postings.to_pylist()
        own = next(row for row in rows if not row["term"])
        ids, lengths = np.frombuffer(own["places"], np.int64), np.frombuffer(own["counts"], np.int64)
        size = 10 + 90 * lengths * n_docs // max(1, n_words)
        scores, rest = {}, {}
        for row in carried.to_pylist():
            scores[row["item"]], rest[row["item"]] = np.zeros(len(ids), np.int64), row["rest"]
            scores[row["item"]][np.frombuffer(row["places"], np.uint32)] = np.frombuffer(row["scores"], np.int64)
        for row in rows:
            if not row["term"]:
                continue
            places, counts = np.frombuffer(row["places"], np.uint32), np.frombuffer(row["counts"], np.uint32).astype(np.int64)
            added = row["weight"] * (1_000_000_000 * counts // (1000 * counts + 8 * size[places]))
            for item in row["items"]:
                if item["item"] not in scores:
                    scores[item["item"]] = np.zeros(len(ids), np.int64)
                scores[item["item"]][places] += added
                rest[item["item"]] = item["rest"]
        if last:
            found = [(item, place, held) for item, held in scores.items() for place in _best(held, ids, top)]
            return pa.table({"item": pa.array([item for item, _, _ in found], pa.string()),
                             "id": pa.array([ids[place] for _, place, _ in found], pa.int64()),
                             "score": pa.array([held[place] for _, place, held in found], pa.int64())})
        out = []
        for item, held in scores.items():
            places = np.flatnonzero((held > 0) & (held + rest[item] * _MOST >= _least_of_best(held, top)))
            out.append({"bundle": own["bundle"], "block": own["block"], "item": item, "rest": rest[item],
                        "places": places.astype(np.uint32).tobytes(), "scores": held[places].tobytes()})
        return pa.Table.from_pylist(out, schema)

    schema = pa.schema([("bundle", pa.int64()), ("block", pa.string()), ("item", pa.string()), ("rest", pa.int64()),
                        ("places", pa.binary()), ("scores", pa.binary())])
    return step


def _item_terms(items: DataFrame, item_col: str, text_col: str, bundle_items: int) -> DataFrame:
    """The distinct terms of each item and the bundle it travels in. Rows that share an id are one item."""
    text = F.translate(text_column(items, text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = items.select(items[item_col].cast("string").alias("item"), text.alias("text"))
    bundles = rows.select("item").distinct().count() // bundle_items + 1
    return rows.select("item", F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle"),
                       F.explode(F.regexp_extract_all("text", F.lit(_TERM), F.lit(0))).alias("term")).distinct()


def _weighed(terms: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """Query terms by bundle: weight, owner, and the items that hold them with the weight that is to come for each."""
    df = index.where("term != ''").groupBy("term").agg(F.sum("docs").alias("df"))
    ratio = F.lit(float(2 * n_docs + 2)) / (2 * F.col("df") + 1).cast("double")
    weight = F.floor(1000 * F.log(ratio)).cast("long")
    owner = F.lit(0)
    for least in OWNERS:
        owner = owner + (F.col("weight") < least).cast("int")
    held = terms.join(df, "term").withColumn("weight", weight).withColumn("owner", owner)
    later = held.groupBy(F.col("item").alias("of")).agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("owner") > stage, F.col("weight"))), F.lit(0)) for stage in range(len(OWNERS) + 1)]).alias("later"))
    return (held.join(later, held["item"].eqNullSafe(later["of"])).groupBy("term", "bundle", "weight", "owner")
            .agg(F.collect_list(F.struct("item", F.get("later", F.col("owner")).alias("rest"))).alias("items")))


def search(docs: DataFrame, items: DataFrame, top: int = 10, bundle_items: int = 256, id_col: str = "doc_id",
           text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The ``top`` best documents of each item by the weights of its terms: the item's id, ``rank``, the document's id, ``score``.

    Scores are whole numbers. Rare terms weigh more, repeats of a term in one
    document add less and less, and long documents need more of them. Equal scores
    rank by ascending id. Only scores above 0 count: an item without a term that
    occurs in a document has no rows, and empty tables give none. Rows of ``items`` that
    share an id, NULL included, are one item with the terms of all of them. Each row of ``docs``
    is a document of its own; a NULL id ranks as -1, and a NULL text has no terms.

    The index is written to the shared checkpoint folder. A task holds the scores of
    about ``bundle_items`` items in one block of documents.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "ranked_search")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    terms = stored(_item_terms(items, item_col, text_col, bundle_items), "item_terms")
    rows = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(-1)).alias("id"), text_column(docs, text_col).alias("text"))
    index = stored(_invert(rows, _filter_of(terms)), "index")
    blocks = index.where("term = ''")
    n_docs, n_words = blocks.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    weighed = stored(_weighed(terms, index, n_docs), "weighed_terms")
    last_bundle = terms.agg(F.coalesce(F.max("bundle"), F.lit(0))).first()[0]
    own = blocks.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(last_bundle)).cast("array<long>")))
    carried = spark.createDataFrame([], _CARRIED)
    for owner in range(len(OWNERS) + 1):
        last = owner == len(OWNERS)
        postings = index.join(weighed.where(F.col("owner") == owner).drop("owner"), "term").unionByName(own, allowMissingColumns=True)
        carried = (carried.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block"))
                   .applyInArrow(_stage(n_docs, n_words, top, last), "item string, id long, score long" if last else _CARRIED))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc("id")))
    return carried.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.col("item").cast(items.schema[item_col].dataType).alias(item_col), "rank", F.col("id").alias(id_col), "score")
