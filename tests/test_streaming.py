"""Streaming jobs: arrival in several files, restarts and replayed batches."""

import os
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidystats.operators.ingest import tidy_observations
from tidystats.operators.versions import release_upsert
from tidystats.schemas import FACT_COLUMNS
from tidystats.streaming import ingest as S
from tidystats.streaming import merge as M
from tidystats.streaming import releases as W

P = "csv-47310-"


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _land(spark, rows, folder, parts):
    """Write the rows as ``parts`` files, each holding whole workbooks."""
    paths = sorted(r[0] for r in rows.select("source_path").distinct().collect())
    for i in range(parts):
        chosen = paths[i::parts]
        (rows.filter(F.col("source_path").isin(chosen)).coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/part={i}"))
    return [f"{folder}/part={i}" for i in range(parts)]


@pytest.fixture(scope="module")
def landed(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/sheet_rows.parquet")
    staging = f"{scratch}/landing-staging"
    parts = _land(spark, rows, staging, 3)
    return rows, parts


def _arrive(parts, landing, upto):
    """Copy the first ``upto`` landed files into the flat landing folder."""
    Path(landing).mkdir(parents=True, exist_ok=True)
    for i, src in enumerate(parts[:upto]):
        for f in sorted(os.listdir(src)):
            dst = f"{landing}/p{i}-{f}"
            if f.endswith(".parquet") and not os.path.exists(dst):
                shutil.copyfile(f"{src}/{f}", dst)


def test_incremental_ingest_resumes_without_loss_or_repeats(spark, sf0001, scratch, landed):
    rows, parts = landed
    landing, store, ckpt = f"{scratch}/ii-landing", f"{scratch}/ii-store", f"{scratch}/ii-ckpt"
    regions = f"{sf0001}/regions.parquet"
    _arrive(parts, landing, 1)
    S.incremental_ingest(spark, landing, regions, store, ckpt, P, max_files_per_trigger=1)
    _arrive(parts, landing, 3)
    S.incremental_ingest(spark, landing, regions, store, ckpt, P, max_files_per_trigger=1)
    # a stop after the last batch wrote its output but before it was committed:
    last = max(int(p.name) for p in Path(ckpt, "commits").iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        Path(ckpt, "commits", name).unlink(missing_ok=True)
    S.incremental_ingest(spark, landing, regions, store, ckpt, P, max_files_per_trigger=1)
    expected = _bag(tidy_observations(rows, P), FACT_COLUMNS)
    assert _bag(S.stored_facts(spark, store), FACT_COLUMNS) == expected
    counts = {r["source_path"]: r["total_rows"] for r in S.load_counts(spark, f"{store}/load_counts").collect()}
    assert sum(counts.values()) == sum(expected.values())


def test_fact_merge_matches_batch_upsert(spark, sf0001, scratch, landed):
    rows, parts = landed
    landing, store, ckpt = f"{scratch}/fm-landing", f"{scratch}/fm-store", f"{scratch}/fm-ckpt"
    releases = spark.read.parquet(f"{sf0001}/releases.parquet")
    obs = spark.read.parquet(f"{sf0001}/observations.parquet")
    # arrive in reverse order, in two runs
    _arrive(list(reversed(parts)), landing, 2)
    M.streaming_fact_merge(spark, landing, releases, store, ckpt, P, max_files_per_trigger=1)
    _arrive(list(reversed(parts)), landing, 3)
    M.streaming_fact_merge(spark, landing, releases, store, ckpt, P, max_files_per_trigger=1)
    got = M.merged_facts(spark, obs, releases, store)
    cols = M.MERGE_COLUMNS[:-4] + ["value", "value_flag", "source_path", "row_no"]
    union = obs.select(*FACT_COLUMNS).unionByName(tidy_observations(rows, P).select(*FACT_COLUMNS))
    expected = release_upsert(union, releases)
    assert _bag(got, cols) == _bag(expected, cols)
    # compacting folds the batches into a new base; reading from it gives the same facts
    last = M.compact(spark, obs, releases, store, f"{scratch}/fm-base")
    base = spark.read.parquet(f"{scratch}/fm-base")
    again = M.merged_facts(spark, base, releases, store, after_batch=last)
    assert _bag(again, cols) == _bag(expected, cols)


def test_weekly_arrivals_count_late_rows(spark, sf001, scratch):
    releases = spark.read.parquet(f"{sf001}/releases.parquet")
    landing, out, ckpt = f"{scratch}/wr-landing", f"{scratch}/wr-out", f"{scratch}/wr-ckpt"
    ordered = releases.orderBy(F.col("received_at").desc_nulls_first()).collect()
    half = len(ordered) // 2
    for i, chunk in enumerate((ordered[:half], ordered[half:], ordered[:3])):
        spark.createDataFrame(chunk, releases.schema).coalesce(1).write.mode("append").parquet(landing)
        W.weekly_release_arrivals(spark, landing, out, ckpt)
    got = {r["week_start"]: (r["deliveries"], r["files"], r["late_files"])
           for r in W.weekly_arrivals(spark, out).collect()}
    weekly = (releases.filter(F.col("received_at").isNotNull())
              .select("source_path", "received_at", W.week_start("received_at").alias("w"),
                      (F.col("received_at") > F.col("published_at") + F.expr("INTERVAL 30 DAYS"))
                      .alias("late"))
              .dropDuplicates(["source_path", "received_at"])
              .groupBy("w").agg(F.count(F.lit(1)).alias("d"),
                                F.count_distinct("source_path").alias("f"),
                                F.count_distinct(F.when(F.col("late"), F.col("source_path"))).alias("l")))
    expected = {r["w"]: (r["d"], r["f"], r["l"]) for r in weekly.collect()}
    assert got == expected


def test_workbooks_split_over_batches_lose_no_rows(spark, sf0001, scratch, landed):
    rows, _ = landed
    landing = f"{scratch}/split-landing"
    rows.repartition(4, "row_no").write.parquet(landing)
    store = f"{scratch}/split-store"
    S.incremental_ingest(spark, landing, f"{sf0001}/regions.parquet", store, f"{scratch}/split-ckpt", P,
                         max_files_per_trigger=2)
    assert _bag(S.stored_facts(spark, store), FACT_COLUMNS) == _bag(tidy_observations(rows, P), FACT_COLUMNS)
