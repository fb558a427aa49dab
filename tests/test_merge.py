"""Merging facts into the stored table, and what a merge changes. All rows are made up for the test."""

import datetime
import glob
from tidystats.operators.versions import release_upsert
from tidystats.plans import jobs
from tidystats.plans.reports import changed_figures
from tidystats.plans.spec import ARCHIVE
from tidystats.sources.tables import read_table

FACTS = ("table_code string, region string, dimension_1 string, dimension_2 string, measure string, year int, "
         "unit string, value double, value_flag string, source_path string, row_no int")


def fact(value, source="a", region="North", year=2023, measure="m", table="t", unit=None, flag=None):
    return table, region, None, None, measure, year, unit, value, flag, source, 1


def releases(spark, **days):
    rows = [(path, datetime.datetime(2024, 1, day)) for path, day in days.items()]
    return spark.createDataFrame(rows, "source_path string, published_at timestamp")


def test_changed_figures(spark):
    beds = next(label for column, label in ARCHIVE.national_measures.items() if column == "beds")

    def national(value, year):
        return fact(value, region=ARCHIVE.national_region, year=year, measure=beds, table=ARCHIVE.national_table,
                    unit=list(ARCHIVE.national_units)[0])

    old = spark.createDataFrame([national(10.0, 2020), national(20.0, 2021), national(4.0, None)], FACTS)
    new = spark.createDataFrame([national(10.0, 2020), national(26.0, 2021), national(5.0, None), national(1.0, 2022)], FACTS)
    regions = spark.createDataFrame([("North", "N", "North", 1000)], "region string, code string, name_en string, population long")
    got = {(r.report, r.year, r.code, r.figure, r.old_value, r.new_value, r.change)
           for r in changed_figures(old, new, regions).collect()}
    assert got == {("national_trends", 2021, None, "beds", 20.0, 26.0, 6.0), ("national_trends", None, None, "beds", 4.0, 5.0, 1.0),
                   ("national_trends", 2022, None, "beds", None, 1.0, None)}


def test_newest_edition_is_merged_into_the_stored_facts(spark, sf0001, tmp_path):
    got = jobs.release_upsert(spark, sf0001, str(tmp_path / "store"))
    wanted = release_upsert(read_table(spark, sf0001, "observations"), read_table(spark, sf0001, "releases"))
    assert len(glob.glob(str(tmp_path / "store" / "version=*"))) == 2
    assert got.count() == wanted.count() and got.exceptAll(wanted.select(got.columns)).isEmpty()
