"""Store and result files: round trips, replacement and missing inputs."""

import os
from collections import Counter
from pathlib import Path

import pytest

from tidystats.plans import jobs
from tidystats.sources.results import read_findings_json, read_result_csv, result_csv


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_result_csv_keeps_nulls_and_numbers(spark, sf001, scratch):
    out = f"{scratch}/csv"
    back = jobs.result_csv_roundtrip(spark, sf001, out_dir=out)
    assert _bag(back) == _bag(jobs.capacity_by_region(spark, sf001))
    assert dict(back.dtypes)["beds"] == "double"
    missing = read_result_csv(spark, f"{scratch}/no-such-result", back.schema)
    assert missing.count() == 0 and missing.columns == back.columns


def test_findings_json_keeps_nulls(spark, sf001, scratch):
    out = f"{scratch}/json"
    back = jobs.findings_json_roundtrip(spark, sf001, out_dir=out)
    assert back.collect() == jobs.headline_findings(spark, sf001).collect()
    text = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(f"{out}/findings")
                     for f in fs if f.endswith(".json"))).read()
    assert '"years"' in text
    missing = read_findings_json(spark, f"{scratch}/no-such-findings", back.schema)
    assert missing.count() == 0 and missing.columns == back.columns


def test_export_replaces_outputs_and_fails_without_facts(spark, sf001, scratch):
    out = f"{scratch}/export"
    first = {r["result"]: r["row_count"] for r in jobs.analysis_export(spark, sf001, out_dir=out).collect()}
    again = {r["result"]: r["row_count"] for r in jobs.analysis_export(spark, sf001, out_dir=out).collect()}
    assert first == again and first["findings"] == 1
    assert spark.read.option("header", True).csv(f"{out}/capacity_by_region").count() == first["capacity_by_region"]
    with pytest.raises(Exception):
        jobs.analysis_export(spark, f"{scratch}/no-such-tables", out_dir=f"{scratch}/export2")


def test_result_csv_keeps_every_text(spark, scratch):
    rows = [(1, " padded "), (2, ""), (3, None), (4, 'a "quote", a comma'), (5, "two\nlines"), (6, "back\\slash")]
    df = spark.createDataFrame(rows, "id int, name string")
    result_csv(df.coalesce(1).sortWithinPartitions("id"), f"{scratch}/texts-csv")
    raw = next(Path(f"{scratch}/texts-csv").glob("*.csv")).read_text()
    assert raw == 'id,name\n1, padded \n2,""\n3,\n4,"a ""quote"", a comma"\n5,"two\nlines"\n6,back\\slash\n'
    got = read_result_csv(spark, f"{scratch}/texts-csv", df.schema)
    assert sorted(map(tuple, got.collect())) == rows
