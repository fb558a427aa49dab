"""Removal of lines that many documents repeat.

Two Bloom filters hold the lines seen once and the lines seen twice. The second one
goes to all tasks. Only lines that it suspects to be repeated are shuffled, for an
exact count of their documents and the choice of the one that keeps them. False
suspects cost a little traffic, never a line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystats.llm.bloom import suspects, twice_seen
from tidystats.llm.texts import id_and_text, map_slices

_SPACE = " \t\n\v\f\r"


def line_key(line: str) -> bytes:
    """What makes two lines equal: no ASCII white space around, A-Z in lower case."""
    return line.strip(_SPACE).encode().lower()


def long_keys(text: str, min_chars: int) -> set[bytes]:
    """The keys of a text's lines that have at least ``min_chars`` characters."""
    return {line_key(line) for line in text.split("\n") if len(line.strip(_SPACE)) >= min_chars}


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(key) for key in keys], np.uint64)


_NO_ID = -(1 << 63)


def _dropped_keys(rows: DataFrame, min_chars: int, min_docs: int, filter_bits: int) -> DataFrame:
    """The keys of the lines that go, as a list for each ``id`` that loses any: ``id, dropped``."""
    seen_twice = rows.sparkSession.sparkContext.broadcast(
        twice_seen(rows, lambda part: _hashes([key for text in part["text"].to_pylist()
                                               for key in long_keys(text, min_chars)]), filter_bits))

    def suspect(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, keys = [], []
        for row, text in zip(part["id"].to_pylist(), part["text"].to_pylist(), strict=True):
            found = long_keys(text, min_chars)
            keys += found
            ids += [row] * len(found)
        kept = np.flatnonzero(suspects(seen_twice.value, _hashes(keys)))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()).take(pa.array(kept)),
                                           pa.array([keys[i] for i in kept.tolist()], pa.binary())], ["id", "key"])

    lines = map_slices(rows, suspect, "id long, key binary")
    repeated = (lines.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
                .where(F.col("n") >= min_docs).checkpoint())  # so that a hot line's join can be split
    return (lines.join(repeated, "key").where("id < keeper")
            .groupBy("id").agg(F.collect_set("key").alias("dropped")))


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bits: int = 1 << 27,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with the texts that :func:`dedup_lines` keeps.

    A text that loses no line stays as it is, NULL too.
    """
    ids = F.coalesce(docs[id_col].cast("long"), F.lit(_NO_ID)).alias("id")
    others = [docs[c] for c in docs.columns if c != text_col]
    rows = docs.select(ids, docs[text_col].alias("text"), F.struct(F.lit(0).alias("0"), *others).alias("row"))
    dropped = _dropped_keys(id_and_text(docs, id_col, text_col).withColumn("id", F.coalesce("id", F.lit(_NO_ID))),
                            min_chars, min_docs, filter_bits)

    def drop(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text if text is None or not keys else "\n".join(line for line in text.split("\n") if line_key(line) not in gone)
                 for text, keys in zip(part["text"].to_pylist(), part["dropped"].to_pylist(), strict=True) for gone in [set(keys or ())]]
        return pa.RecordBatch.from_arrays([part["row"], pa.array(texts, pa.string())], ["row", "text"])

    joined = rows.join(dropped, "id", "left")
    kept = map_slices(joined, drop, T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("text", T.StringType())]))
    return kept.select(*[(kept["text"] if c == text_col else kept["row"][c]).alias(c) for c in docs.columns])


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bits: int = 1 << 27,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without repeated lines: ``doc_id, n_lines, n_dropped, kept``.

    A line whose key (see ``line_key``) has ``min_chars`` characters or more and
    occurs in ``min_docs`` rows or more stays only in the row with the largest
    id that holds it; rows sharing that id all keep it. ``n_lines`` counts the
    lines before. A NULL or empty text is one empty line. A NULL id ranks below
    all others. Other columns are ignored.

    ``filter_bits`` fixes the size of the Bloom filters; some ten bits for each
    distinct line keep false suspects rare.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("id", F.coalesce("id", F.lit(_NO_ID)))
    dropped = _dropped_keys(rows, min_chars, min_docs, filter_bits)

    def drop(part: pa.RecordBatch) -> pa.RecordBatch:
        counts, removed, kept = [], [], []
        for text, keys in zip(part["text"].to_pylist(), part["dropped"].to_pylist(), strict=True):
            all_lines, gone = text.split("\n"), set(keys or ())
            stay = [line for line in all_lines if line_key(line) not in gone] if gone else all_lines
            counts.append(len(all_lines))
            removed.append(len(all_lines) - len(stay))
            kept.append("\n".join(stay))
        return pa.RecordBatch.from_arrays(
            [part["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept"])

    result = map_slices(rows.join(dropped, "id", "left"), drop,
                        "doc_id long, n_lines long, n_dropped long, kept string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
