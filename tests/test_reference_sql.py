"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows
from tidystats.plans import jobs
from tidystats.plans.oracles import available, reference_sql

JOBS_WITH_SQL = [n for n in available() if hasattr(jobs, n)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path, duck_connection(path)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    result = getattr(jobs, name)(spark, path)
    expected = duck_rows(con, reference_sql(name))
    assert_same_rows(spark_rows(result), expected)
