"""Byte-level BPE encoding and decoding.

A segment tree over the byte positions of a pre-token holds, for each span, the
leftmost pair of the lowest rank. Its root names the next merge. A merge changes
three leaves at most, so it costs a logarithmic number of tree nodes. The trees
of many pre-tokens of like length are kept side by side in arrays and take each
step together.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidystats.llm.pretokens import SPLIT_PATTERN, pre_tokens
from tidystats.llm.texts import id_and_text, map_slices

_SPLIT = regex.compile(SPLIT_PATTERN)
_NONE = np.iinfo(np.int64).max


class Ranks(NamedTuple):
    """A vocabulary by rank: the bytes of each id and the id each pair of ids merges to."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    def pair_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that ``left`` followed by ``right`` merges to, or ``_NONE``."""
        wanted = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], _NONE)


def read_ranks(lines: bytes) -> Ranks:
    """Ranks from lines of a base64 token and its rank, which is also its id."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    tokens = [b""] * (max(ranks.values()) + 1)
    pairs = {}
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left * len(tokens) + right] = rank
    keys = np.array(sorted(pairs), np.int64)
    return Ranks(tokens, np.array([ranks[bytes([b])] for b in range(256)], np.int64), keys,
                 np.array([pairs[key] for key in keys.tolist()], np.int64))


def _merge_all(ranks: Ranks, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Merge each row of byte ids as far as the ranks allow; -1 marks positions merged away.

    ``ids`` has a power of two of columns, with row ``i`` filled up to ``lengths[i]``.
    """
    rows, size = ids.shape
    after = np.tile(np.arange(1, size + 1), (rows, 1))
    before = np.tile(np.arange(-1, size - 1), (rows, 1))
    tree = np.full((rows, 2 * size), _NONE, np.int64)
    if size > 1:
        first = ranks.pair_ids(ids[:, :-1], ids[:, 1:])
        first[np.arange(1, size) >= lengths[:, None]] = _NONE
        places = np.arange(size - 1)
        # A leaf is the rank, then the position: the smallest is the leftmost of the lowest rank.
        tree[:, size:-1] = np.where(first == _NONE, _NONE, first * size + places)
    level = size // 2
    while level:
        tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        level //= 2
    live = np.flatnonzero(tree[:, 1] != _NONE)
    while len(live):
        rank, at = np.divmod(tree[live, 1], size)
        gone = after[live, at]
        following, previous = after[live, gone], before[live, at]
        ids[live, at], ids[live, gone] = rank, -1
        after[live, at] = following
        inside = following < lengths[live]
        before[live[inside], following[inside]] = at[inside]
        right = ranks.pair_ids(rank, ids[live, np.where(inside, following, at)])
        left = ranks.pair_ids(ids[live, np.maximum(previous, 0)], rank)
        leaves = np.stack([at, np.maximum(previous, 0), gone])
        values = np.stack([
            np.where(inside & (right != _NONE), right * size + at, _NONE),
            np.where(left != _NONE, left * size + previous, _NONE),
            np.full(len(live), _NONE)])
        # Without a previous part, its leaf stands for the merged one.
        values[1] = np.where(previous < 0, values[0], values[1])
        nodes = leaves + size
        tree[live, nodes] = values
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[live, nodes] = np.minimum(tree[live, 2 * nodes], tree[live, 2 * nodes + 1])
        live = live[tree[live, 1] != _NONE]
    return ids


class Ragged(NamedTuple):
    """Runs of ids of different lengths: run ``i`` starts at ``firsts[i]`` of ``flat``."""

    flat: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    def take(self, runs: np.ndarray) -> np.ndarray:
        """The ids of the given runs, one after another."""
        n = self.lengths[runs]
        ends = np.cumsum(n)
        return self.flat[np.arange(n.sum()) + np.repeat(self.firsts[runs] - ends + n, n)]


def encode_pieces(ranks: Ranks, pieces: list[bytes], cells: int = 1 << 18) -> Ragged:
    """The ids of each piece, merged by rank within the piece."""
    lengths = np.array([len(piece) for piece in pieces], np.int64)
    sizes = np.left_shift(1, np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    flats, firsts, counts, done = [np.empty(0, np.int64)], np.zeros_like(lengths), np.zeros_like(lengths), 0
    for size in np.unique(sizes).tolist():
        members = np.flatnonzero((sizes == size) & (lengths > 0))
        step = max(1, cells // size)
        for some in (members[start:start + step] for start in range(0, len(members), step)):
            held = b"".join(pieces[i].ljust(size, b"\0") for i in some.tolist())
            ids = ranks.byte_ids[np.frombuffer(held, np.uint8)].reshape(len(some), size)
            ids[np.arange(size) >= lengths[some][:, None]] = -1
            kept = _merge_all(ranks, ids, lengths[some]) >= 0
            counts[some] = kept.sum(axis=1)
            firsts[some] = done + np.cumsum(counts[some]) - counts[some]
            flats.append(ids[kept])
            done += len(flats[-1])
    return Ragged(np.concatenate(flats), firsts, counts)


class Encoder:
    """Encodes texts, keeping the ids of up to ``keep`` pre-tokens from one call to the next."""

    def __init__(self, ranks: Ranks, keep: int = 300_000):
        self.ranks, self.keep = ranks, keep
        self._forget()

    def _forget(self) -> None:
        nothing = np.empty(0, np.int64)
        self.known: dict[str, int] = {}
        self.ids = Ragged(nothing, nothing, nothing)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new pre-tokens, each match of the split pattern encoded on its own."""
        found = [_SPLIT.findall(word) for word in words]
        pieces = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
        encoded = encode_pieces(self.ranks, [piece.encode() for piece in pieces.dictionary.to_pylist()])
        codes = pieces.indices.to_numpy()
        ends = np.cumsum([len(part) for part in found])
        sums = np.concatenate([[0], np.cumsum(encoded.lengths[codes])])
        lengths = np.diff(sums[np.concatenate([[0], ends])])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        firsts = len(self.ids.flat) + np.cumsum(lengths) - lengths
        added = Ragged(encoded.take(codes), firsts, lengths)
        self.ids = Ragged(*map(np.concatenate, zip(self.ids, added, strict=True)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        codes, starts, words = pre_tokens(texts)
        if len(self.known) > self.keep:
            self._forget()
        if new := [word for word in words if word not in self.known]:
            self._learn(new)
        runs = np.array([self.known[word] for word in words], np.int64)[codes]
        return [self.ids.take(runs[start:end]) for start, end in pairwise(starts.tolist())]


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> Encoder:
    return Encoder(read_ranks(rank_lines))


def encode(docs: DataFrame, rank_lines: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id, ids``.

    ``rank_lines`` is the content of a rank file. A NULL or empty text has no
    ids, special strings are ordinary text, repeated rows each give a row, and
    other columns are ignored.
    """
    def step(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = _encoder(rank_lines).encode(rows["text"].to_pylist())
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        flat = np.concatenate(ids) if ids else np.empty(0)
        return pa.RecordBatch.from_arrays(
            [rows["id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))],
            ["doc_id", "ids"])

    return map_slices(id_and_text(docs, id_col, text_col), step, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_lines: bytes, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for.

    NULL ids give NULL and no ids give no bytes. An id outside the vocabulary
    raises. Any column called ``decoded`` is replaced.
    """
    tokens = read_ranks(rank_lines).tokens
    rows = encoded.drop("decoded") if ids_col != "decoded" else encoded
    schema = rows.withColumn("decoded", rows[ids_col].cast("string").cast("binary")).schema

    def run(batches):
        for batch in batches:
            at, ids = batch[ids_col].offsets.to_pylist(), batch[ids_col].values.to_numpy(zero_copy_only=False)
            valid = batch[ids_col].is_valid().to_pylist()
            texts = [b"".join(map(tokens.__getitem__, ids[a:b].tolist())) if ok else None
                     for a, b, ok in zip(at[:-1], at[1:], valid, strict=True)]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return rows.mapInArrow(run, schema)
