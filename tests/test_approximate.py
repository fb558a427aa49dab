"""Approximate jobs stay within their stated error of the exact answer."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tidystats.plans import jobs


def test_rate_quartiles_are_rates_near_their_rank(spark, sf001):
    exact = (jobs.capacity_all_years(spark, sf001)
             .filter(F.col("beds_per_100k").isNotNull()).select("year", "beds_per_100k").collect())
    by_year = defaultdict(list)
    for r in exact:
        by_year[r["year"]].append(r["beds_per_100k"])
    got = jobs.approx_rate_quantiles(spark, sf001).collect()
    assert {r["year"] for r in got} == set(by_year)
    for r in got:
        values = sorted(by_year[r["year"]])
        n = len(values)
        assert r["n_regions"] == n
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, est in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{est} is not one of the year's rates"
            assert min(abs(k - target) for k in ranks) <= slack


def test_distinct_series_within_five_percent(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet").filter(F.col("value").isNotNull())
    nulls = obs.select("table_code", "region", "dimension_1", "dimension_2", "measure",
                       "unit").distinct().groupBy("table_code").count().collect()
    exact = {r["table_code"]: r["count"] for r in nulls}
    got = {r["table_code"]: r["n_series"] for r in jobs.approx_distinct_series(spark, sf001).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= round(0.05 * n), (code, got[code], n)
