"""Plan shape: filters reach the scan, columns are pruned, no Python in the reports."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidystats.operators.indicators import positions
from tidystats.operators.versions import release_upsert
from tidystats.plans import jobs
from tidystats.sources.tables import read_table


@pytest.fixture(autouse=True)
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_national_slice_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(jobs.national_trends(spark, sf001))
    assert "PushedFilters: [IsNotNull(table_code), IsNotNull(region), EqualTo(table_code,47310-01)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "obs_id" not in scan and "statistic" not in scan and "source_path" not in scan


def test_capacity_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.capacity_by_region(spark, sf001))
    assert "EqualTo(year,2023)" in plan and "EqualTo(dimension_1,Alle Einrichtungen)" in plan
    for scan in (l for l in plan.splitlines() if "FileScan parquet" in l and "observations" in l):
        assert "dimension_2" not in scan and "obs_id" not in scan


@pytest.mark.parametrize("name", ["headline_findings", "latest_edition_trends", "etl_load_rows",
                                  "per_capita_all_measures", "league_movement"])
def test_no_python_stage(spark, sf001, name):
    if name == "etl_load_rows":
        from tidystats.operators.ingest import tidy_observations
        df = tidy_observations(spark.read.parquet(f"{sf001}/sheet_rows.parquet"), "csv-47310-")
    else:
        df = getattr(jobs, name)(spark, sf001)
    plan = _plan(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_positions_split_a_hot_group(spark):
    # most rows fall into group 0; group NULL and ties on the value are present
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, 0).when(F.col("id") % 10 == 8, None)
        .otherwise(F.col("id") % 3).alias("g"),
        (F.col("id") % 13).cast("double").alias("v"), F.col("id").alias("code"))
    order = [F.col("v").desc(), F.col("code").asc()]
    got = positions(df, ["g"], order, partitions=16)
    brute = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got.select("g", "code", "position").collect()), key=key) == \
        sorted(map(tuple, brute.select("g", "code", "position").collect()), key=key)


def test_positions_without_groups(spark):
    # one league over all rows, spread over many range partitions, with tied values
    df = spark.range(0, 3000).select((F.col("id") % 7).cast("double").alias("v"),
                                     F.col("id").alias("code"))
    order = [F.col("v").desc(), F.col("code").asc()]
    got = positions(df, [], order, partitions=12)
    brute = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, got.select("code", "position").collect())) == \
        sorted(map(tuple, brute.select("code", "position").collect()))


def test_sheet_headers_are_the_broadcast_side(spark, sf001):
    from tidystats.operators.ingest import tidy_observations
    rows = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    plan = _plan(tidy_observations(rows, "csv-47310-"))
    join = [line for line in plan.splitlines() if "BroadcastHashJoin" in line][0]
    # the data rows (left) stream through; the one-row-per-sheet layout is built
    assert "BuildRight" in join


def test_broadcast_only_within_the_bound(spark):
    from tidystats.operators.relate import broadcast_if_small
    df = spark.range(10)
    assert "broadcast" in broadcast_if_small(df, 10)._jdf.queryExecution().logical().toString().lower()
    assert broadcast_if_small(df, 9) is df
    # a larger bound decides, whatever the size of the side itself
    assert broadcast_if_small(df, 10, bound=spark.range(11)) is df


def test_facts_look_up_the_catalogue_without_a_shuffle(spark, sf001):
    plan = _plan(release_upsert(read_table(spark, sf001, "observations"), read_table(spark, sf001, "releases")))
    join = [line for line in plan.splitlines() if "BroadcastHashJoin" in line][0]
    # the facts stream through; the one-row-per-workbook catalogue is built
    assert "LeftOuter" in join and "BuildRight" in join
