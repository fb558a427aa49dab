"""The versioned store: loads, stopped runs, compaction and merges. All rows are made up for the tests."""

import datetime
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tidystats.operators.versions import source_published
from tidystats.plans import jobs
from tidystats.plans.merge import CURRENT_FACTS, merge_facts
from tidystats.schemas import OBSERVATIONS
from tidystats.sources.store import ConcurrentChange, VersionedStore
from tidystats.sources.tables import read_table

SCHEMA = "table_code string, id int, name string"


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def store(spark, tmp_path):
    return VersionedStore(spark, str(tmp_path / "store"), spark.createDataFrame([], SCHEMA).schema)


def rows(spark, *found):
    return spark.createDataFrame(list(found), SCHEMA)


def test_versions_stay_whole_and_readable(spark, store):
    assert store.version() == 0 and store.read().count() == 0 and store.files().count() == 0
    first = [("a b/c", 1, None), ("a b/c", 1, None), ("d=1 ", 2, "")]
    assert store.append(rows(spark, *first)) == 1
    assert store.append(rows(spark, ("d=1 ", 3, "x"))) == 2
    assert store.replace(rows(spark, ("a b/c", 9, "new"), ("e", 4, None)), ["a b/c"]) == 3
    assert bag(store.read(1)) == Counter(first)
    assert bag(store.read()) == Counter([("a b/c", 9, "new"), ("e", 4, None), ("d=1 ", 2, ""), ("d=1 ", 3, "x")])
    assert store.append(rows(spark, ("z", 1, None)).limit(0)) == 4 and bag(store.read()) == bag(store.read(3))


@pytest.mark.parametrize("step", ["_write", "_commit"])
def test_a_stopped_compaction_neither_loses_nor_repeats_rows(spark, store, monkeypatch, step):
    for part in range(3):
        store.append(rows(spark, *[(f"t{i % 2}", i, None) for i in range(part, part + 10)]))
    held = bag(store.read())

    def stopped(*args):
        if step == "_commit":  # the rows are written, the manifest's folder is there, its file is not
            Path(store.path, "versions", "version=4", "_temporary").mkdir(parents=True)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, step, stopped)
        with pytest.raises(KeyboardInterrupt):
            store.compact()
    assert store.version() == 3 and bag(store.read()) == held
    version = store.compact()
    assert bag(store.read()) == held and {row["n_files"] for row in store.files().collect()} == {1}
    assert store.compact() == version and bag(store.read(3)) == held


def test_large_partitions_keep_several_files(spark, store):
    for part in range(6):
        store.append(spark.range(3000).select(F.lit("big").alias("table_code"), F.col("id").cast("int"), F.md5(F.concat("id", F.lit(part))).alias("name")))
    size = store.files().first()["n_bytes"]
    store.compact(file_bytes=size // 3)
    after = store.files().first()
    assert 1 < after["n_files"] <= 4 and after["n_rows"] == 18000
    assert store.compact(file_bytes=size // 3) == store.version()


def test_each_merged_file_has_a_task_of_its_own(spark, store, monkeypatch):
    for part in range(2):
        store.append(spark.range(400).select(F.concat(F.lit("t"), F.col("id") % 20).alias("table_code"), F.col("id").cast("int"), F.lit(str(part)).alias("name")))
    write, dealt = store._write, []

    def watched(moved):
        dealt.extend(moved.groupBy(F.spark_partition_id()).agg(F.count_distinct("table_code"), F.count(F.lit(1))).collect())
        return write(moved)

    monkeypatch.setattr(store, "_write", watched)
    store.compact()
    assert sorted(tuple(row)[1:] for row in dealt) == [(1, 40)] * 20


def test_two_changes_at_once(spark, store):
    store.append(rows(spark, ("a", 1, None)))
    with pytest.raises(ConcurrentChange):
        store._commit(set(), 0)


def test_compaction_of_all_facts(spark, sf0001, tmp_path):
    got = jobs.fact_store_compaction(spark, sf0001, str(tmp_path / "facts")).collect()
    facts = read_table(spark, sf0001, "observations")
    assert {(r.table_code, r.n_rows) for r in got} == set(map(tuple, facts.groupBy("table_code").count().collect()))
    assert all(r.files_after == 1 <= r.files_before for r in got) and any(r.files_before > 1 for r in got)
    assert bag(VersionedStore(spark, str(tmp_path / "facts"), OBSERVATIONS).read()) == bag(facts)


CHANGES = """
WITH old AS ({old}), new AS ({new}), pairs AS (
    SELECT n.*, o.table_code AS was, (n.value, n.value_flag) IS DISTINCT FROM (o.value, o.value_flag) AS differs,
           (n.source_path, n.row_no) IS DISTINCT FROM (o.source_path, o.row_no) AS moved
    FROM new n LEFT JOIN old o ON n.table_code = o.table_code AND n.region = o.region AND n.measure = o.measure
        AND n.dimension_1 IS NOT DISTINCT FROM o.dimension_1 AND n.dimension_2 IS NOT DISTINCT FROM o.dimension_2
        AND n.year IS NOT DISTINCT FROM o.year AND n.unit IS NOT DISTINCT FROM o.unit)
SELECT table_code, count(was), count(*), count(*) FILTER (was IS NULL), count(*) FILTER (was IS NOT NULL AND (differs OR moved)),
       count(*) FILTER (was IS NOT NULL AND differs), bool_or(was IS NULL OR differs OR moved)
FROM pairs GROUP BY table_code"""


def test_merge_rewrites_only_what_changes(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "facts"), CURRENT_FACTS)
    releases = spark.createDataFrame([(path, datetime.datetime(2024, 1, day)) for path, day in (("a", 1), ("b", 2), ("c", 3))],
                                     "source_path string, published_at timestamp")

    def facts(*found):
        return spark.createDataFrame([(table, region, None, None, "m", 2023, None, value, None if value else "nil", path, 1)
                                      for table, region, value, path in found], CURRENT_FACTS)

    store.append(facts(("t1", "North", 1.0, "b"), ("t1", "South", 2.0, "b"), ("t2", "North", 3.0, "b")))
    arrived = facts(("t1", "North", None, "c"), ("t1", "South", 9.0, "a"), ("t1", "East", 4.0, "a"), ("t2", "North", 8.0, "a"))
    got = {tuple(row) for row in merge_facts(store, arrived, source_published(releases)).collect()}
    assert got == {("t1", 2, 3, 1, 1, 1, True), ("t2", 1, 1, 0, 0, 0, False)}
    assert {(r.table_code, r.region, r.value) for r in store.read().collect()} == {
        ("t1", "North", None), ("t1", "South", 2.0), ("t1", "East", 4.0), ("t2", "North", 3.0)}
    assert {(key, load) for key, load in store._parts(2) if key == "t2"} <= store._parts(1)
    again = merge_facts(store, arrived, source_published(releases)).collect()
    assert store.version() == 2 and not any(row["rewritten"] for row in again)
