"""Check every job that has a reference SQL query against that query's result."""

import pytest

from leaselens.catalog import find_jobs
from leaselens.expected import get_expected_sql
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    data_dir,
    parametrize_jobs,
    in_background,
    get_selected_jobs,
    session_with_settings,
)

EXACT_JOBS = [job for job in find_jobs().values() if get_expected_sql(job)]


def start_comparisons(request, spark, input_dir, settings):
    def compare_with_sql(job):
        assert_matches_sql(
            job(session_with_settings(spark, settings), input_dir), job, input_dir
        )

    return in_background(compare_with_sql, get_selected_jobs(request))


@pytest.fixture(scope="module")
def on_given_tables(request, spark):
    with start_comparisons(request, spark, data_dir("sf0.01"), {}) as comparisons:
        yield comparisons


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    with start_comparisons(
        request, spark, odd_dir, LARGE_TABLE_SETTINGS
    ) as comparisons:
        yield comparisons


@parametrize_jobs(EXACT_JOBS)
def test_job_matches_reference_sql(on_given_tables, job):
    on_given_tables[job].result()


@parametrize_jobs(EXACT_JOBS)
def test_job_matches_reference_sql_on_edge_cases_without_broadcast_joins(
    on_odd_tables, job
):
    on_odd_tables[job].result()
