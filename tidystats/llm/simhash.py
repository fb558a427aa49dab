"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint of 64 bits is cut into four segments. Of two fingerprints within
the distance, take the segment in which they differ most: outside of it they
differ in few bits. So there is one table for each segment, keyed by the other
48 bits. A query flips each small set of bits among those, segment by segment,
fetches what the tables hold under the resulting key, and keeps a match only if
the complete distance is small enough. Copies are collapsed to one fingerprint
first. A key leaves 16 bits free, which bounds what it can hold.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystats.llm.components import components
from tidystats.llm.texts import id_and_text, map_slices

BITS, SEGMENTS = 64, 4
_WIDTH = BITS // SEGMENTS


def fingerprint(text: bytes, words: int, seed: int = 42) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without any word."""
    parts = text.lower().split()
    if not parts:
        return 0
    if len(parts) <= words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(parts), seed)]
    else:
        joined = b" ".join(parts)
        ends = np.cumsum([len(part) + 1 for part in parts])
        starts = np.concatenate([[0], ends[:-1]])[:len(parts) - words + 1]
        hashes = [xxhash.xxh64_intdigest(joined[a:b], seed)
                  for a, b in zip(starts.tolist(), (ends[words - 1:] - 1).tolist(), strict=True)]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    ones = np.array([np.unpackbits(octets[:, i:i + 1], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                     for i in range(8)]).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SimHash of every text: ``doc_id, fingerprint`` (the 64 bits as a long).

    Words are parted by ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle has is one shingle.
    """
    def step(rows: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(text, words) for text in rows["text"].cast(pa.binary()).to_pylist()]
        return pa.RecordBatch.from_arrays([rows["id"], pa.array(np.array(prints, np.uint64).view(np.int64))],
                                          ["doc_id", "fingerprint"])

    return map_slices(id_and_text(docs, id_col, text_col), step, "doc_id long, fingerprint long")


def probes(max_distance: int) -> list[tuple[int, int]]:
    """Pairs of a left-out segment and a mask of flipped bits that find every pair within the distance.

    The left-out segment is the one with most differing bits, the last of them
    on a tie, so a mask that could not go with such a segment is left away.
    """
    found = []
    for flips in range(max_distance):
        for places in combinations(range(BITS), flips):
            held = [sum(place // _WIDTH == segment for place in places) for segment in range(SEGMENTS)]
            for left_out in (s for s in range(SEGMENTS) if not held[s]):
                needed = max([0, *held[:left_out], *(n + 1 for n in held[left_out + 1:] if n)])
                if needed <= max_distance - flips:
                    found.append((left_out, sum(1 << place for place in places)))
    return found


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``prints`` has one column of distinct fingerprints.
    """
    masks = [_signed(~(((1 << _WIDTH) - 1) << (s * _WIDTH)) % (1 << BITS)) for s in range(SEGMENTS)]
    each = prints.toDF("fingerprint")

    def keyed(entries: list[tuple[int, int]]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(_signed(m)).alias("mask")) for s, m in entries])
        spread = each.select("fingerprint", F.explode(values).alias("probe"))
        kept = F.element_at(F.array(*map(F.lit, masks)), F.col("probe.segment") + 1)
        return spread.select("fingerprint", F.col("probe.segment").alias("segment"),
                             F.col("fingerprint").bitwiseXOR(F.col("probe.mask")).bitwiseAND(kept).alias("key"))

    table = keyed([(s, 0) for s in range(SEGMENTS)]).withColumnRenamed("fingerprint", "match")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("match")))
    return (keyed(probes(max_distance)).join(table, ["segment", "key"])
            .where((F.col("fingerprint") != F.col("match")) & (distance <= max_distance))
            .select(F.least("fingerprint", "match").alias("a"), F.greatest("fingerprint", "match").alias("b"))
            .distinct())


def near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of near-duplicates: ``doc_id, fingerprint, component_id``.

    Texts are linked if their fingerprints differ in at most ``max_distance``
    bits. ``component_id`` is the smallest id that a document reaches over
    links, its own included. Texts without words (NULL, empty) share the
    fingerprint 0. Repeated rows each give a row; a NULL id is never the
    smallest unless its group has no other. Other columns are ignored.
    """
    prints = fingerprints(docs, words, id_col, text_col).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    joined = components(links(groups.select("fingerprint"), max_distance))
    owners = (groups.join(joined, groups["fingerprint"] == joined["node"], "left")
              .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "least"))
    least = owners.groupBy("component").agg(F.min("least").alias("component_id"))
    named = owners.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
