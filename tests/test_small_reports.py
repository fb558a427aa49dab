"""Reports on a few rows made up for the test, with expected values worked out by hand."""

import pytest

from tidystats.plans import reports as R
from tidystats.plans.spec import ARCHIVE as S
from tidystats.schemas import FACTS, REGIONS


def fact(table, region, measure, year, value, unit="Anzahl", dim1=None, flag=None):
    return ("wb", 1, table, "", region, dim1, None, measure, year, unit,
            None if value is None else float(value), flag)


@pytest.fixture(scope="module")
def tables(spark):
    rows = []
    for year, values in {2001: (40, 800, 5000, 10, 50), 2023: (30, 1000, 6000, 5, 60)}.items():
        units = ("Anzahl", "Anzahl", "Anzahl", "in Tagen", "in Prozent")
        rows += [fact(S.national_table, S.national_region, label, year, value, unit)
                 for label, value, unit in zip(S.national_measures.values(), values, units, strict=True)]
    for region, beds, icu, used, staff in (("Nord", 600, 60, 70, (900, 100, 300)), ("Süd", 400, 10, 80, (500, 50, 400))):
        rows += [fact(S.capacity_table, region, label, 2023, value, dim1=S.total_pin)
                 for label, value in zip(S.capacity_measures.values(), (beds, icu, used), strict=True)]
        rows += [fact(S.staffing_table, region, label, 2023, value, dim1=S.total_pin)
                 for label, value in zip(S.staffing_measures.values(), staff, strict=True)]
    # None of these may count: a breakdown, another year, a flagged value, a repeated row.
    rows += [fact(S.capacity_table, "Nord", S.beds_measure, 2023, 7000, dim1="Kleine Einrichtungen"),
             fact(S.capacity_table, "Nord", S.beds_measure, 2022, 7000, dim1=S.total_pin),
             fact(S.capacity_table, "Süd", S.beds_measure, 2023, None, dim1=S.total_pin, flag="nil"),
             fact(S.capacity_table, "Süd", S.beds_measure, 2023, 400, dim1=S.total_pin)]
    regions = [("Nord", "N", "North", 200_000), ("Süd", "S", "South", 100_000), ("West", "W", "West", 0)]
    return spark.createDataFrame(rows, FACTS), spark.createDataFrame(regions, REGIONS)


def test_national_trends(tables):
    got = {row["year"]: row for row in R.national_trends(tables[0], S).collect()}
    assert {year: (row["hospitals"], row["beds"], row["cases"]) for year, row in got.items()} == {
        2001: (40, 800, 5000), 2023: (30, 1000, 6000)}


def test_capacity(tables):
    got = [(row["code"], row["beds_per_100k"], row["icu_beds_per_100k"]) for row in R.capacity_by_region(*tables, S).collect()]
    assert got == [("S", 400.0, 10.0), ("N", 300.0, 30.0)]


def test_capacity_reads_only_the_bed_table(tables):
    plan = R.capacity(*tables, S, 2023)._jdf.queryExecution().optimizedPlan().toString()
    assert S.capacity_table in plan and S.staffing_table not in plan


def test_staffing(tables):
    got = {row["code"]: (row["nursing_fte_per_bed"], row["beds_per_nursing_fte"]) for row in R.staffing_by_region(*tables, S).collect()}
    assert got == {"N": (0.5, 2.0), "S": (1.0, 1.0)}


def test_findings_of_nothing_are_null(tables):
    empty, regions = tables[0].limit(0), tables[1]
    got = R.findings(R.national_trends(empty, S), R.capacity(empty, regions, S, 2023),
                     R.staffing(empty, regions, S, 2023)).collect()
    assert len(got) == 1 and all(value is None for value in got[0])
