"""A trie of conversations: the openings that they share, and what caching those would save.

Every conversation is a path of prefixes, each named by a 128-bit digest of its
turns. A prefix is owned by the smallest conversation that has it, and all that
lies above it is on the path of its owner. So the conversations can be dealt over shards
at will: a shard gives its distinct digests slots by a minimal perfect hash, scatters
the figures of the prefixes that its conversations own into flat arrays, and adds
them up from the deepest prefixes to the root over an array of parent slots. The sums
of all shards are then added by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystats.llm.texts import text_column

ROOT = bytes(16)
_NONE = b"\xff" * 16  # stands for the parent of the root
_NOBODY = hashlib.sha256(b"").hexdigest()

#: Rows that a shard gathers before it adds them up.
SHARD_ROWS = 200_000


class SlotTable:
    """A minimal perfect hash of distinct digests: n digests have the slots 0 to n - 1.

    Digests that meet no other in a level's field take their place there; the others
    go on to the next level. Each slot keeps its digest, so one that is not in the
    table is told apart.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, self.first = [], []
        kept, left = [], digests
        while len(left):
            size = len(left) * 5 // 4 + 1
            places = self._places(left, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            settled = alone[places]
            self.first.append(sum(map(len, kept)))
            self.levels.append(np.where(alone, np.cumsum(alone) - 1, -1))
            kept.append(left[settled][np.argsort(places[settled])])
            left = left[~settled]
        self.digests = np.concatenate(kept) if kept else digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = digests[:, 0] ^ (digests[:, 1] + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not in the table."""
        slots = np.full(len(digests), -1, np.int64)
        for level, (ranks, first) in enumerate(zip(self.levels, self.first, strict=True)):
            found = ranks[self._places(digests, level, len(ranks))]
            slots = np.where((slots < 0) & (found >= 0), found + first, slots)
        if len(self.digests):
            slots[(self.digests[slots] != digests).any(axis=1)] = -1
        return slots


def _numbers(digests: pa.Array) -> np.ndarray:
    """Digests of 16 bytes as two numbers each."""
    return np.frombuffer(b"".join(digests.fill_null(_NONE).to_pylist()), np.uint64).reshape(-1, 2)


def ordered_turns(conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv, place, content, words``: turns numbered from 1 with a digest of role and text, and the words of the text.

    Equal turn numbers go by role and text, and turns without a number come first. A NULL role or text
    counts as empty. Rows without a conversation are left out; repeated rows are turns of their own.
    """
    rows = conversations.select(conversations[conv_col].cast("long").alias("conv"), conversations[turn_col].alias("turn"),
                                text_column(conversations, role_col).alias("role"), text_column(conversations, text_col).alias("text")
                            ).where("conv is not null")
    place = F.row_number().over(Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    content = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    return rows.select("conv", place.alias("place"), content.alias("content"),
                       F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


def _starts(turns: DataFrame) -> DataFrame:
    return turns.where("place = 1").select("conv", F.lit(0).alias("place"), F.lit(None).cast("binary").alias("content"), F.lit(0).alias("words"))


def with_starts(turns: DataFrame) -> DataFrame:
    """The turns with a row of place 0 at the start of each conversation."""
    return turns.unionByName(_starts(turns))


def with_borrowed_openings(turns: DataFrame, family: int = 20) -> DataFrame:
    """Turns of rebuilt conversations, with a row of place 0 at the start of each, turns left or not.

    Conversation c opens with the first h turns of conversation c - c % ``family`` in
    place of its own first h, where h is CRC32 of c in decimal, modulo 4.
    """
    taken = F.crc32(F.col("conv").cast("string")) % 4
    starts = _starts(turns)
    heads = turns.where((F.col("conv") % family == 0) & (F.col("place") <= 3)).withColumnRenamed("conv", "first")
    opened = (starts.select("conv", (F.col("conv") - F.col("conv") % family).alias("first")).join(heads, "first")
              .where(F.col("place") <= taken).select(turns.columns))
    return turns.where(F.col("place") > taken).unionByName(opened).unionByName(starts)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all prefixes, from turns in order; ``is_end`` marks a whole conversation."""
    conv, prefix, depth, held = None, ROOT, 0, None
    for batch in batches:
        rows = [] if held is None else [held]
        for now, content, words in zip(*(batch[name].to_pylist() for name in ("conv", "content", "words")), strict=True):
            if content is None:  # the start of the next conversation
                if rows:
                    rows[-1] = (*rows[-1][:-1], True)
                conv, prefix, depth, parent = now, ROOT, 0, None
            else:
                parent, depth = prefix, depth + 1
                prefix = hashlib.blake2b(parent + content, digest_size=16).digest()
            rows.append((conv, depth, prefix, parent, words, False))
        held = rows.pop() if rows else None
        yield _prefixes(rows)
    if held is not None:
        yield _prefixes([(*held[:-1], True)])


def _prefixes(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 6
    types = pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      ["conv", "depth", "digest", "parent", "words", "is_end"])


def _add_up(rows: pa.Table) -> pa.RecordBatch:
    """Sums of ``leaves`` and ``saved`` over everything below each prefix of a shard."""
    digests = _numbers(rows["digest"].combine_chunks())
    table = SlotTable(np.unique(digests, axis=0))
    slots, n = table.find(digests), len(table.digests)
    parents, depths, sums = np.full(n, -1), np.zeros(n, np.int64), np.zeros((n, 2), np.int64)
    parents[slots] = table.find(_numbers(rows["parent"].combine_chunks()))
    depths[slots] = rows["depth"].to_numpy()
    np.add.at(sums, slots, np.stack([rows["leaves"].to_numpy(), rows["saved"].to_numpy()], axis=1))
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        inner = level[parents[level] >= 0]
        np.add.at(sums, parents[inner], sums[inner])
    return pa.RecordBatch.from_arrays([pa.array([d.tobytes() for d in table.digests], pa.binary()), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                                      ["digest", "leaves", "saved"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows ordered by conversation and falling depth into shards of whole conversations.

    A conversation longer than a shard is cut as well: what its lower part adds
    up to goes on to the row above.
    """
    held, carried = None, (0, 0)
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        while held.num_rows >= SHARD_ROWS:
            convs, depths = held["conv"].to_numpy(), held["depth"].to_numpy()
            whole = int(np.searchsorted(convs, convs[-1]))
            cut = whole or int(np.searchsorted(-depths, -depths[-1]))
            if not cut:
                break
            part, held = _with_carried(held.slice(0, cut), carried), held.slice(cut)
            yield _add_up(part)
            carried = (0, 0) if whole else tuple(int(part[name].to_numpy().sum()) for name in ("leaves", "saved"))
    if held is not None and held.num_rows:
        yield _add_up(_with_carried(held, carried))


def _with_carried(rows: pa.Table, carried: tuple[int, int]) -> pa.Table:
    """The rows with the carried sums added to the first."""
    for name, more in zip(("leaves", "saved"), carried, strict=True):
        figures = rows[name].to_numpy().copy()
        figures[0] += more
        rows = rows.set_column(rows.schema.get_field_index(name), name, [figures])
    return rows


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conversation ids of each prefix, from rows in that order."""
    now, state = None, None
    for batch in batches:
        done = []
        digests, convs = batch["digest"].to_pylist(), batch["conv"].to_pylist()
        for digest, conv in zip(digests, convs, strict=True):
            if digest != now:
                if now is not None:
                    done.append((now, state.hexdigest()))
                now, state = digest, hashlib.sha256(str(conv).encode())
            else:
                state.update(b",%d" % conv)
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["digest", "ends_sha256"])
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], ["digest", "ends_sha256"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one (root) included.

    ``turns`` comes from :func:`ordered_turns` by way of :func:`with_starts` or :func:`with_borrowed_openings`.
    ``conv_id`` is the smallest conversation with the opening, ``n_convs`` how many
    have it, ``n_leaves`` and ``saved_tokens`` are sums over all openings that go on from
    it. ``saved_tokens`` counts the words that need no second computing when shared openings are cached.
    ``ends_sha256`` names the conversations that end there. No turns give no rows.

    Tasks read conversations as streams and hold ``SHARD_ROWS`` prefixes, however
    long a conversation is or how many share an opening.
    """
    prefixes = "conv long, depth long, digest binary, parent binary, words long, is_end boolean"
    paths = turns.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(_chain, prefixes).checkpoint()
    nodes = paths.groupBy("digest", "parent", "depth", "words").agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "digest", "left").fillna(0, ["n_children"]).checkpoint()
    owned = nodes.select(F.col("conv_id").alias("conv"), "depth", "digest", "parent", (F.col("n_children") == 0).cast("long").alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    figures = paths.select("conv", "depth", "digest", "parent", F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")).unionByName(owned)
    sums = (figures.repartition("conv").sortWithinPartitions("conv", F.desc("depth")).mapInArrow(_shards, "digest binary, leaves long, saved long")
            .groupBy("digest").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    ends = (paths.where("is_end").select("digest", "conv").repartition("digest").sortWithinPartitions("digest", "conv")
            .mapInArrow(_hash_ends, "digest binary, ends_sha256 string"))
    above = nodes.where("n_children > 0").select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "digest").join(ends, "digest", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256")))
