"""Check that every job with a reference SQL query matches the DuckDB result."""

import pytest

from swipewatch.catalog import data_folder_jobs
from swipewatch.operators.lookup import BROADCAST_BYTES_SETTING
from swipewatch.operators.pieces import PIECE_ROWS_SETTING
from swipewatch.sources.replay import BATCHES_SETTING
from swipewatch.threads import run_concurrently
from tests.compare import assert_matches_sql, get_reference_sql

JOBS = data_folder_jobs()


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that forces large-table plans on small inputs: chunking, salted joins and more batches."""
    session = spark.newSession()
    for name, value in {
        PIECE_ROWS_SETTING: 4,
        BROADCAST_BYTES_SETTING: 0,
        BATCHES_SETTING: 3,
    }.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, as_if_large, tiny_data, odd_data, empty_data, name
):
    def assert_job_matches_sql(session, data_dir):
        assert_matches_sql(
            JOBS[name](session, data_dir), data_dir, get_reference_sql(name)
        )

    run_concurrently(
        spark,
        lambda: assert_job_matches_sql(spark, tiny_data),
        lambda: assert_job_matches_sql(as_if_large, odd_data),
        lambda: assert_job_matches_sql(spark, empty_data),
    )
