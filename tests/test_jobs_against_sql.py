"""Tests that each job with an equivalent SQL query returns exactly that query's result."""

import pytest

from dataproof.plans.registry import all_jobs, equivalent_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in all_jobs().items() if equivalent_sql(job)]
JOBS_WITHOUT_SQL = [name for name in all_jobs() if name not in JOBS_WITH_SQL]


@pytest.fixture
def data_dirs(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(
    spark, data_dirs, side_by_side, request, name, tables
):
    def run_case(name, tables):
        job = all_jobs()[name]
        data_dir = data_dirs[tables]
        assert_matches_sql(job(spark, data_dir), job, data_dir)

    side_by_side(request, run_case)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_empty_tables(
    spark, empty_dir, side_by_side, request, name
):
    def run_case(name):
        expected_counts = {
            "label_check_suite": 2,
            "catalog_profile": 32,
            "contract_gated_publish": 6,
        }
        assert len(all_jobs()[name](spark, empty_dir).collect()) == expected_counts.get(
            name, 0
        )

    side_by_side(request, run_case)
