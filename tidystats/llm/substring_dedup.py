"""Removal of long byte strings that occur more than once.

Equal strings have the same least hash among their short byte grams. So texts are
cut into stretches with the same least hash. On one side of its least gram, at least
half of the rest of a string follows: a stretch only goes on if a Bloom filter has seen
the gram twice with that much on the same side. Equal stretches go on as one.
Stretches with one hash meet in one
block of text, for which the Burrows-Wheeler transform is built. Backward extension
of string intervals, breadth first, gives the common prefixes of neighbouring
suffixes by increasing length. It stops at the wanted length: neighbours without a
value by then share a string at least that long.

A passage that stands in many texts, each time between other words, gives one hash
more text than a block should hold. Such a hash is parted among several blocks. The
strings that may stand in more than one of them are then counted by themselves.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystats.llm.bloom import suspects, twice_seen
from tidystats.llm.texts import id_and_text, map_slices

_END = 0xFF  # never in UTF-8, so it can end a stretch
_LONGEST = 4096  # starts in one stretch


def _longer(hashes: np.ndarray, done: int, size: int) -> np.ndarray:
    """Hashes of runs of ``size`` bytes from those of ``done`` bytes, both powers of two."""
    while done < size:
        joined = hashes[:-done] * np.uint64(0x9E3779B97F4A7C15)
        joined += hashes[done:]
        hashes, done = joined ^ joined >> np.uint64(31), done * 2
    return hashes


def _grams(raw: bytes, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes, a power of two, from the hashes of its halves."""
    return _longer(np.frombuffer(raw, np.uint8).astype(np.uint64), 1, size)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def stretches(raw: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes with the same least gram hash.

    Gives the first and the last start (exclusive) of each run and its hash. Then, for
    all places where a gram is the least of some string, the hashes of the gram with the
    bytes on either side of it, and that of the gram alone. Equal strings at two places
    share one of these sides.
    """
    if len(raw) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 3
    size = 1 << max(0, length.bit_length() - 3)
    hashes, width = _grams(raw, size), length - size + 1
    least = _sliding(np.minimum, hashes, width)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    if len(least) > _LONGEST:
        starts = np.union1d(starts, np.arange(0, len(least), _LONGEST))
    beyond = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(hashes == _sliding(np.maximum, np.concatenate([beyond, least, beyond]), width))
    # Of the other bytes of a string, at least half stand before its least gram or after it.
    half = width // 2
    side, part = half + size, 1 << (half + size).bit_length() - 1
    before, after = chosen[chosen >= half], chosen[chosen + side <= len(raw)]
    first, parts = np.concatenate([before - half, after]), _longer(hashes, size, part)
    sides = parts[first] * np.uint64(0x9E3779B97F4A7C15) ^ parts[first + side - part]
    sides[len(before):] ^= np.uint64(1)
    return starts, np.append(starts[1:], len(least)), least[starts], sides, hashes[np.concatenate([before, after])]


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` bytes at least.

    A suffix is sorted as one number: the ranks of its first and its second part, then
    its start. For this, ``text`` must be shorter than 2 MB.
    """
    n = len(text)
    bits = np.uint64(n.bit_length())
    sorted_to = (64 - n.bit_length()) // 8
    padded = np.concatenate([text, np.zeros(sorted_to, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(sorted_to):
        key = key << np.uint64(8) | padded[i:i + n]
    while True:
        ordered = np.sort(key << bits | np.arange(n, dtype=np.uint64))
        order = (ordered & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int32)
        ordered >>= bits
        ranks = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]), dtype=np.uint64)
        if sorted_to >= depth or ranks[-1] == n:
            return order
        rank = np.zeros(n + sorted_to, np.uint64)
        rank[order] = ranks
        key = rank[:n] << bits | rank[sorted_to:]
        sorted_to *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``text`` whether the ``length`` bytes from there occur elsewhere in it.

    Places less than ``length`` bytes before an end mark have no defined value.
    """
    n = len(text)
    order = _suffix_order(text, length)
    before = text[order - 1]  # the Burrows-Wheeler transform
    by_char = np.argsort(before, kind="stable").astype(np.int32)
    back = np.empty(n, np.int32)
    back[by_char] = np.arange(n, dtype=np.int32)
    same = before[by_char[1:]] == before[by_char[:-1]]
    previous, following = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    previous[by_char[1:][same]] = by_char[:-1][same]
    following[by_char[:-1][same]] = by_char[1:][same]
    # Whether the common prefix of the suffixes i - 1 and i is still unknown.
    unknown = np.ones(n + 1, bool)
    unknown[[0, n]] = False
    low, high = np.array([0], np.int32), np.array([n], np.int32)
    for _ in range(length):
        sizes = high - low
        ends = np.cumsum(sizes, dtype=np.int32)
        place = np.arange(ends[-1], dtype=np.int32) + np.repeat(low - ends + sizes, sizes)
        place_low, place_high = np.repeat(low, sizes), np.repeat(high, sizes)
        inside = before[place] != _END
        # Extended by a character, an interval goes from its first to its last occurrence.
        low = np.sort(back[place[inside & (previous[place] < place_low)]])
        high = np.sort(back[place[inside & (following[place] >= place_high)]]) + np.int32(1)
        new = unknown[high]
        low, high = low[new], high[new]
        unknown[high] = False
        if not len(low):
            break
    found = np.zeros(n, bool)
    found[order[unknown[:-1] | unknown[1:]]] = True
    return found


def _edges(flags: np.ndarray) -> np.ndarray:
    """First and last place (exclusive) of each run of true flags."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).reshape(-1, 2)


def _string_hashes(raw: bytes, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes, from those of its first and last bytes."""
    size = 1 << length.bit_length() - 1
    grams = _grams(raw, size)
    return grams[:len(raw) - length + 1] * np.uint64(0x9E3779B97F4A7C15) ^ grams[length - size:]


def with_pieces(distinct: DataFrame, block_bytes: int) -> DataFrame:
    """The stretches with a ``piece``: which part of its hash, or NULL if the hash fits a block.

    Each piece holds about ``block_bytes`` of text.
    """
    size = F.sum(F.length("stretch"))
    # With the copies, this reads the same columns as the join, so Spark shuffles the stretches once for both.
    large = (distinct.groupBy("hash").agg(F.ceil(size / block_bytes).alias("pieces"), F.sum("copies").alias("all"))
             .where("pieces > 1 and all > 1").select("hash", "pieces"))
    return (distinct.join(F.broadcast(large), "hash", "left")
            .withColumn("piece", F.pmod(F.xxhash64("digest"), F.col("pieces"))).drop("pieces"))


def _blocks(batches, size: int) -> Iterator[list[dict]]:
    """Rows in groups of about ``size`` bytes of text that never part a piece, or a hash without pieces."""
    held, n, last = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if n >= size and (row["hash"], row["piece"]) != last:
                yield held
                held, n = [], 0
            held.append(row)
            n += len(row["stretch"])
            last = row["hash"], row["piece"]
    if held:
        yield held


def dedup_substrings(docs: DataFrame, length: int = 200, filter_bits: int = 1 << 28, block_bytes: int = 1 << 18,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without repeated strings: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Every byte inside a string of ``length`` bytes that also starts anywhere else,
    in the same text or another, is removed, wherever it stands: no occurrence
    stays. Strings never cross texts and are judged on the input. ``n_spans``
    counts the maximal removed runs, ``kept`` holds the other bytes. A NULL text
    counts as empty. Repeated rows repeat each other's text, so both lose it.
    Other columns are ignored.

    ``filter_bits`` fixes the size of the Bloom filters. With fewer than some twenty bits
    for each hundred bytes of text, more stretches are compared than needed.
    ``block_bytes`` is the text compared at a time, half a megabyte at most.
    """
    if block_bytes > 1 << 19:
        raise ValueError("block_bytes must not exceed 524288")
    rows = id_and_text(docs, id_col, text_col).select(
        F.coalesce("id", F.lit(-(1 << 63))).alias("id"), "text", F.xxhash64("text").alias("version"))

    def hashes(part: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([stretches(raw, length)[3] for raw in part["text"].cast(pa.binary()).to_pylist()])

    seen_twice = rows.sparkSession.sparkContext.broadcast(twice_seen(rows, hashes, filter_bits))

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        out: list[tuple] = []
        for row, version, raw in zip(part["id"].to_pylist(), part["version"].to_pylist(),
                                     part["text"].cast(pa.binary()).to_pylist(), strict=True):
            starts, ends, own, sides, grams = stretches(raw, length)
            kept = np.isin(own, grams[suspects(seen_twice.value, sides)])
            for start, end, value in zip(starts[kept].tolist(), ends[kept].tolist(), own[kept].view(np.int64).tolist(),
                                         strict=True):
                stretch = raw[start:end + length - 1]
                out.append((row, version, start, value, xxhash.xxh3_128_digest(stretch), stretch))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
        columns = zip(*out, strict=True) if out else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                          ["id", "version", "start", "hash", "digest", "stretch"])

    found = map_slices(rows, cut, "id long, version long, start int, hash long, digest binary, stretch binary")
    distinct = found.groupBy("digest").agg(F.count("*").alias("copies"), F.first("hash").alias("hash"),
                                           F.first("stretch").alias("stretch"))

    def expand(batches):
        for block in _blocks(batches, block_bytes):
            texts = [row["stretch"] + b"\xff" for row in block]
            ends = np.cumsum([len(text) for text in texts]).tolist()
            flags = repeated_starts(np.frombuffer(b"".join(texts), np.uint8), length)
            # A stretch stands for its copies too, so all of its strings occur again.
            flags |= np.repeat([row["copies"] > 1 for row in block], [len(text) for text in texts])
            runs = [_edges(flags[end - len(text):end - length]).astype("<i4").tobytes()
                    for end, text in zip(ends, texts, strict=True)]
            # Stretches of a parted hash go on with their text, for the comparison with other blocks.
            parted = [row["stretch"] if row["piece"] is not None else None for row in block]
            some = [i for i, run in enumerate(runs) if run or parted[i]]
            columns = [[block[i]["digest"] for i in some], [runs[i] for i in some], [parted[i] for i in some]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["digest", "runs", "text"])

    compared = (with_pieces(distinct, block_bytes).repartition("hash", "piece").sortWithinPartitions("hash", "piece")
                .mapInArrow(expand, "digest binary, runs binary, text binary").checkpoint())
    parted = compared.where("text is not null")

    def string_hashes(part: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([_string_hashes(raw, length) for raw in part["text"].to_pylist()])

    strings_twice = rows.sparkSession.sparkContext.broadcast(twice_seen(parted, string_hashes, filter_bits))

    def strings(part: pa.RecordBatch) -> pa.RecordBatch:
        """Strings that may stand in several blocks: with their place, or once without if known to be repeated."""
        known, single = set(), []
        for digest, runs, raw in zip(*(part[name].to_pylist() for name in ("digest", "runs", "text")), strict=True):
            repeated = np.zeros(len(raw) - length + 1, bool)
            for start, end in np.frombuffer(runs, "<i4").reshape(-1, 2).tolist():
                repeated[start:end] = True
            maybe = suspects(strings_twice.value, _string_hashes(raw, length))
            known.update(xxhash.xxh3_128_digest(raw[at:at + length]) for at in np.flatnonzero(maybe & repeated).tolist())
            single.extend((xxhash.xxh3_128_digest(raw[at:at + length]), digest, struct.pack("<2i", at, at + 1))
                          for at in np.flatnonzero(maybe & ~repeated).tolist())
        columns = zip(*single, *((string, None, None) for string in known), strict=True) if single or known else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["string", "digest", "runs"])

    across = (map_slices(parted, strings, "string binary, digest binary, runs binary").groupBy("string")
              .agg(F.count("*").alias("n"), F.collect_list(F.when(F.col("digest").isNotNull(), F.struct("digest", "runs")))
                   .alias("places")).where("n > 1").select(F.inline("places")))
    repeated = compared.where("length(runs) > 0").select("digest", "runs").unionByName(across)
    removed = (found.select("id", "version", "start", "digest").join(repeated, "digest")
               .groupBy("id", "version").agg(F.collect_list(F.struct("start", "runs")).alias("found")))

    def remove(part: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for raw, spans in zip(part["text"].cast(pa.binary()).to_pylist(), part["found"].to_pylist(), strict=True):
            steps = np.zeros(len(raw) + 1, np.int64)
            for span in spans or ():
                runs = np.frombuffer(span["runs"], "<i4").reshape(-1, 2) + span["start"]
                np.add.at(steps, runs[:, 0], 1)
                np.add.at(steps, runs[:, 1] + length - 1, -1)
            gone = np.cumsum(steps)[:-1] > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if spans else raw
            out.append((len(raw), int(gone.sum()), len(_edges(gone)), kept))
        sizes, gone, runs, kept = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays(
            [part["id"], *(pa.array(c, pa.int64()) for c in (sizes, gone, runs)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = map_slices(rows.join(removed, ["id", "version"], "left"), remove,
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))
