"""Ranked search against a plain version. All texts are made up for the tests."""

import random
from collections import Counter

import pyarrow as pa

from tests.llm import brute
from tidystats.llm import ranked_search

DOCS, ITEMS = "doc_id long, text string, block string, term int", "item_id long, text string, weight string"


def word_texts(seed, n, longest):
    words = ["the", "The", "a1", "Él", "漢字", "x-y", "über", "zz9", "rare", "Straße"] + [f"w{i}" for i in range(60)]
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, [50, 30] + [1] * (len(words) - 2), k=rng.randint(0, longest))) for _ in range(n)]


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_terms():
    texts = pa.array(["skipped", "Ab-c9  É\x85漢 ", "", None, "\x1f\n", "end"]).slice(1)
    terms, counts = ranked_search.terms_of(texts.fill_null(""))
    assert terms.to_pylist() == ["ab", "c9", "É\x85漢", "end"] and counts.tolist() == [3, 0, 0, 0, 1]


def test_equals_plain_search(spark):
    texts = word_texts(1, 300, 40)
    docs = list(enumerate(texts + texts[:20] + ["", None, " \n", "the " * 5000 + "rare"]))  # copies tie
    items = list(enumerate(word_texts(2, 30, 12))) + [(3, "rare words of a second row"), (None, "über zz9"), (90, None), (91, "unknown")]
    rows = spark.createDataFrame([(doc, text, "b", 1) for doc, text in docs], DOCS).repartition(7)
    wanted = spark.createDataFrame([(item, text, "w") for item, text in items], ITEMS)
    for size in (256, 5):
        assert bag(ranked_search.search(rows, wanted, bundle_items=size)) == Counter(brute.ranked(docs, items))
    assert bag(ranked_search.search(rows, wanted, top=1)) == Counter(brute.ranked(docs, items, 1))


def test_few_owners_prune_nothing_that_counts(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "OWNERS", (5000, 4000, 3000, 2000, 1000, 100))
    docs, items = list(enumerate(word_texts(5, 400, 30))), list(enumerate(word_texts(6, 10, 25)))
    got = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1),
                               spark.createDataFrame(items, "item_id long, text string"), top=3)
    assert bag(got) == Counter(brute.ranked(docs, items, 3))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "one")], "doc_id long, text string"), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert ranked_search.search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
