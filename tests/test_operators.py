"""Generic operators on small frames, and properties of the reports."""

import pytest
from pyspark.sql import functions as F

from tidystats.operators import indicators as X
from tidystats.operators import relate as L
from tidystats.operators.ingest import sheet_select, text_clean
from tidystats.plans import jobs
from tidystats.plans import reports as R


@pytest.fixture(scope="module")
def series(spark):
    rows = [("a", 2000, 10.0, 5.0), ("a", 2001, 20.0, None), ("a", 2002, 30.0, 15.0),
            ("b", 2000, 0.0, 1.0), ("b", 2001, 4.0, 2.0), ("b", None, 9.0, 9.0)]
    return spark.createDataFrame(rows, "g string, year int, x double, y double")


def test_rebase_index_per_group(series):
    got = {(r["g"], r["year"]): (r["xi"], r["yi"]) for r in
           X.rebase_index(series, "year", {"xi": "x", "yi": "y"}, by=["g"]).collect()}
    assert got == {("a", 2000): (100.0, 100.0), ("a", 2002): (300.0, 300.0),
                   ("b", 2000): (None, 100.0), ("b", 2001): (None, 200.0)}


def test_minmax_and_median_split(series):
    got = {(r["g"], r["year"]): r["s"] for r in X.minmax_scale(series, "y", "s", by=["g"]).collect()}
    assert got[("a", 2000)] == 0.0 and got[("a", 2002)] == 1.0 and got[("a", 2001)] is None
    assert got[("b", None)] == 1.0
    flat = {r["x"]: r["s"] for r in X.minmax_scale(series.filter("g = 'a'"), "x", "s").collect()}
    assert flat == {10.0: 0.0, 20.0: 0.5, 30.0: 1.0}
    split = {(r["g"], r["year"]): (r["median"], r["at_or_above"])
             for r in X.median_split(series, "y", by=["g"]).collect()}
    assert split[("a", 2000)] == (10.0, False) and split[("a", 2002)] == (10.0, True)
    assert ("a", 2001) not in split


def test_constant_metric_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "k int, v double")
    assert sorted((r["k"], r["s"]) for r in X.minmax_scale(df, "v", "s").collect()) == [
        (1, 0.0), (2, 0.0), (3, None)]


def test_endpoints_extremes_and_precision(series):
    ends = {r["g"]: r.asDict() for r in X.period_endpoints(series, "year", ["x", "y"], by=["g"]).collect()}
    assert (ends["a"]["first_year"], ends["a"]["x_first"], ends["a"]["y_last"]) == (2000, 10.0, 15.0)
    assert ends["b"]["last_year"] == 2001 and ends["b"]["x_last"] == 4.0
    ext = {r["g"]: r.asDict() for r in X.extremes(series, "y", "year", "year", by=["g"]).collect()}
    assert (ext["a"]["highest_label"], ext["a"]["lowest_label"], ext["a"]["n_rows"]) == (2002, 2000, 2)
    prec = X.report_precision(series.filter("g = 'a'"), counts=["x"], levels=["y"]).collect()
    assert sorted(r["x"] for r in prec) == [10, 20, 30]
    pc = X.point_change(series, "x", "y", "d").filter("g = 'a' and year = 2000").first()["d"]
    assert pc == -5.0


def test_ratio_and_rates_with_zero_divisors(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0), (3.0, 7.0, 100000)], "a double, b double, pop bigint")
    got = X.per_capita_rate(X.ratio_pair(df, "a", "b", "ab", "ba"), {"r": "a"}, "pop").collect()
    assert [(r["ab"], r["ba"], r["r"]) for r in got] == [(None, 0.0, None), (0.429, 2.33, 3.0)]


def test_ranking_and_ordering(series):
    ranked = X.metric_ranking(series, "y", "year", "year").select("g", "year", "position").collect()
    assert sorted(r["position"] for r in ranked) == [1, 2, 3, 4, 5]
    ordered = [r["y"] for r in X.ordered_result(series, "y", descending=True, tie="g").collect()]
    assert ordered[-1] is None and ordered[0] == 15.0


def test_melt_then_pivot_gives_back_the_table(series):
    long = L.melt_series(series, ["g", "year"], {"x": "x", "y": "y"}, name="measure")
    assert long.count() == 2 * series.count()
    back = L.measure_pivot(long, ["g", "year"], {"x": "x", "y": "y"})
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, series.collect()), key=str)


def test_append_and_complete_rows(spark, series):
    other = spark.createDataFrame([("c", 1.0)], "g string, z double")
    both = L.append_sheets([series, other])
    assert both.count() == 7 and "z" in both.columns
    assert L.complete_rows(series, ["x", "y"]).count() == 5


def test_sheet_select_and_text_clean(spark):
    df = spark.createDataFrame([("csv-47310-01", " a "), ("Inhalt", " "), ("csv-47310-02", None)],
                               "sheet string, t string")
    sel = sheet_select(df, "csv-47310-")
    assert sorted(r["table_code"] for r in sel.collect()) == ["47310-01", "47310-02"]
    assert [r["t"] for r in text_clean(df, ["t"]).collect()] == ["a", "", ""]
    assert [r["t"] for r in text_clean(df, ["t"], blank_as_null=True).collect()] == ["a", None, None]


@pytest.mark.parametrize("parts", [1, 13])
def test_reports_do_not_depend_on_partitioning(spark, sf001, parts):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    regions = spark.read.parquet(f"{sf001}/regions.parquet")
    base = R.findings(*R.report_year_tables(obs, regions)).collect()
    shuffled = obs.repartition(parts, "measure")
    assert R.findings(*R.report_year_tables(shuffled, regions)).collect() == base


def test_every_fact_has_value_or_flag(spark, sf001):
    stored = jobs.etl_load(spark, sf001)
    bad = stored.filter(F.col("value").isNull() == F.col("value_flag").isNull()).count()
    assert bad == 0
