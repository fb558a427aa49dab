"""The conversation trie against a plain version. All turns are made up for the tests."""

import random
from collections import Counter

import numpy as np

from tests.llm import brute
from tidystats.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, place int, digest string"


def chats(n=90):
    """Conversations with common openings, gaps, repeated and unnumbered turns, NULL texts and one very long one."""
    rng = random.Random(4)
    rows = [(conv, turn, rng.choice(["user", None]), rng.choice(["hello there", "yes", "", None, "tell me more\nplease"]))
            for conv in range(n) if conv % 20 or conv < 60 for turn in range(rng.randint(1, 6))]
    rows += [(7, None, "user", "first of all"), (7, 1, "user", "again"), (7, 1, "user", "again"), (10**12, 5, "user", "hello there")]
    return rows + [(41, turn, "user", f"turn {turn // 2}") for turn in range(100, 400)]


def bag(df):
    return Counter(map(tuple, df.collect()))


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, "d") for row in rows], SCHEMA).repartition(5)


def turns(df):
    return prefix_trie.ordered_turns(df, "conv_id", "turn", "role", "text")


def test_equals_plain_trie(spark):
    rows = chats()
    held = turns(table(spark, rows + [(None, 1, "user", "of no conversation")]))
    assert bag(prefix_trie.prefix_trie(prefix_trie.with_starts(held))) == Counter(brute.trie(rows, rebuild=False))
    assert bag(prefix_trie.prefix_trie(prefix_trie.with_borrowed_openings(held))) == Counter(brute.trie(rows))


def test_shards_shorter_than_a_conversation():
    import pyarrow as pa
    rows, want, rng = [], Counter(), random.Random(1)
    for conv in range(6):
        for depth in range(rng.choice([3, 40]), -1, -1):
            key = b"%016d" % (depth if depth < 2 else conv * 1000 + depth)
            parent = None if not depth else b"%016d" % (depth - 1 if depth < 3 else conv * 1000 + depth - 1)
            for figure in (0, rng.randint(0, 9)):
                rows.append({"conv": conv, "depth": depth, "digest": key, "parent": parent, "leaves": figure, "saved": 2 * figure})
    for row in rows:
        for above in range(row["depth"] + 1):
            want[b"%016d" % (above if above < 2 else row["conv"] * 1000 + above)] += row["leaves"]
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 7]) for i in range(0, len(rows), 7)]
    for size in (5, 30, 1000):
        prefix_trie.SHARD_ROWS, kept = size, prefix_trie.SHARD_ROWS
        try:
            got = Counter()
            for part in prefix_trie._shards(iter(batches)):
                for row in part.to_pylist():
                    got[row["digest"]] += row["leaves"]
                    assert row["saved"] == 2 * row["leaves"]
        finally:
            prefix_trie.SHARD_ROWS = kept
        assert got == want


def test_slots_are_minimal_and_perfect():
    digests = np.random.default_rng(3).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    held = prefix_trie.SlotTable(digests[:4000])
    assert sorted(held.find(digests[:4000])) == list(range(4000))
    assert set(held.find(digests[4000:])) == {-1}
    assert prefix_trie.SlotTable(digests[:0]).find(digests[:3]).tolist() == [-1, -1, -1]


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(prefix_trie.with_borrowed_openings(turns(table(spark, chats()).limit(0)))).count() == 0
