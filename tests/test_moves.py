"""How often, and how, rows move between tasks: read from the plans of small tables made up for the tests."""
from tidystats.operators.versions import current_facts, edition_revisions
from tidystats.plans import jobs
from tidystats.plans.merge import facts_by_table
from tidystats.schemas import OBSERVATIONS, RELEASES


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def moves(df):
    """The steps that move facts between tasks, by their columns."""
    return [line for line in plan(df).splitlines() if "Exchange hashpartitioning(table_code" in line]


def test_years_are_compared_where_they_are_summed_up(spark, tmp_path):
    spark.createDataFrame([], OBSERVATIONS).write.parquet(f"{tmp_path}/observations.parquet")
    assert len(moves(jobs.year_over_year(spark, str(tmp_path)))) == 1


def test_editions_are_compared_where_they_are_summed_up(spark):
    assert len(moves(edition_revisions(spark.createDataFrame([], OBSERVATIONS), spark.createDataFrame([], RELEASES)))) == 1


def test_facts_are_not_sorted_before_they_are_moved(spark):
    published = spark.createDataFrame([], "source_path string, published_at timestamp")
    before = plan(current_facts(spark.createDataFrame([], OBSERVATIONS), published)).split("Exchange hashpartitioning(table_code", 1)[1]
    assert "SortAggregate" not in before


def test_merged_facts_are_moved_once_to_be_stored(spark):
    published = spark.createDataFrame([], "source_path string, published_at timestamp")
    assert len(moves(facts_by_table(spark.createDataFrame([], OBSERVATIONS), published))) == 1
