"""Stages of the corpus pipeline on small tables made up for the tests."""

import pytest

import corpus_pipeline

PASSAGE = "one two three four five six seven eight nine ten"
LINE = "a footer of more than twenty characters"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, new_text string, id string"


def table(spark, texts, ids=None):
    """Documents with columns whose names the stages use themselves; ids are given or missing."""
    return spark.createDataFrame([(ids[i] if ids else None, text, "en", "s", len(text or ""), i, "new", "x")
                                  for i, text in enumerate(texts)], SCHEMA).repartition(3)


def numbers(df):
    return sorted(row["row"] for row in df.collect())


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    spark.createDataFrame([(1, "the"), (2, PASSAGE), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, ["the house", f"the {PASSAGE} eleven", None, "the house"], ids=[1, 1, None, 1])
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert numbers(kept) == [0, 2, 3] and kept.columns == docs.columns


def test_texts_without_language_go(spark):
    texts = ["the cat sat on the mat and the dog lay on the rug"] * 30 + ["12345 67890", None, ""]
    assert numbers(corpus_pipeline.identify_language(spark, table(spark, texts), "")) == list(range(30))


def test_lines_go_from_all_documents_but_one(spark):
    texts = [f"{LINE}\nfirst", f"second\n{LINE.upper()} ", LINE, None, "short\nshort", ""]
    docs = table(spark, texts, ids=[5, 4, None, None, 1, 1])
    kept = {row["row"]: row.asDict() for row in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert len(kept) == 6 and [kept[i]["text"] for i in (3, 4, 5)] == [None, "short\nshort", ""]
    assert sum(LINE in (row["text"] or "").lower() for row in kept.values()) == 1
    assert all(row["n_chars"] == (None if row["text"] is None else len(row["text"])) for row in kept.values())
    assert {row["new_text"] for row in kept.values()} == {"new"}


def test_whole_run(spark, tmp_path):
    prose = "the cat sat on the mat and the dog lay on the rug by number"
    texts = [f"{prose} {word} {word} {word}\n{LINE}" for word in ("red", "blue", "green", "white")] * 2 + [f"{prose} {PASSAGE}", "123", None]
    table(spark, texts, ids=range(len(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 1 <= len(rows) <= 8 and all(row["n_tokens"] == len(row["ids"]) > 10 for row in rows)
    assert sum(LINE in row["text"] for row in rows) <= 1 and not any(PASSAGE in row["text"] for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_empty_tables(spark, tmp_path, name, stage):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert stage(spark, table(spark, ["x"]).limit(0), str(tmp_path)).count() == 0
