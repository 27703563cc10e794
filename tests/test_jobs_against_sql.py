"""Each job with a reference query in its sibling ``*_sql`` module must match that query's result in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from deedflow.catalog import JOBS
from tests.support import assert_matches_sql, run_cases_concurrently


def _get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if _get_reference_sql(name)]


def _make_sql_check(spark, folder: str):
    return lambda name: assert_matches_sql(
        JOBS[name](spark, folder), folder, _get_reference_sql(name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_extract(request, spark, extract, name):
    run_cases_concurrently(request, _make_sql_check(spark, extract))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_with_ties_nulls_and_hot_keys(
    request, spark, crowded_extract, large_tables, name
):
    run_cases_concurrently(request, _make_sql_check(spark, crowded_extract))
