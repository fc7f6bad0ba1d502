"""Tests that jobs expressible in SQL match DuckDB on typical, corrupted and empty datasets."""

import pytest

from opslake import duckdb_sql
from opslake.cli import get_export_jobs
from tests.background import run_cases
from tests.comparison import assert_matches_sql

STATEMENTS = duckdb_sql.statements()


@pytest.fixture(scope="module", params=["usual_data", "scrambled_data", "empty_data"])
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "scrambled_data":
        # AQE would coalesce small shuffles into one partition, hiding partition boundary bugs.
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def assert_job_matches_sql(name):
        rows = assert_matches_sql(
            get_export_jobs()[name](session, data_dir), STATEMENTS[name], data_dir
        )
        assert (
            rows or request.param != "usual_data"
        ), "agreeing on no rows shows nothing"

    return run_cases(request, assert_job_matches_sql)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(set(get_export_jobs()) - set(STATEMENTS)))
def test_job_without_reference_sql_preserves_schema_on_empty_input(
    spark, small_data, empty_data, name
):
    job = get_export_jobs()[name]
    result_df = job(spark, empty_data)
    result_df.collect()
    assert result_df.dtypes == job(spark, small_data).dtypes
