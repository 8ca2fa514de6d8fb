"""Compare each plan with the SQL statement of the same name, and reports with Python references."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fillflow.plans.catalog import all_plans
from fillflow.plans.sql import has_statement, load_statement
from tests import plain_reports
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb

PLANS = all_plans()
PLANS_WITH_SQL = [name for name in PLANS if has_statement(name)]


def matches_statement(spark, tables_dir, name):
    assert_matches_sql(
        PLANS[name](spark, tables_dir), connect_duckdb(tables_dir), load_statement(name)
    )


def matches_plain_loops(spark, tables_dir, name):
    expected = list(plain_reports.REPORTS[name](plain_reports.load(tables_dir)))
    assert expected, "the rows do not exercise this plan"
    assert_rows_equal(PLANS[name](spark, tables_dir), expected)


def assert_empty_with_columns(spark, tables_dir, name):
    result = PLANS[name](spark, tables_dir)
    assert result.columns and result.isEmpty()


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def verify(spark, request, outcomes):
    """Run a check for one plan. The first call runs all of the test's cases concurrently.

    Job scheduling overhead dominates on tables this small, so concurrency is several times faster.
    """

    def run_check(check, tables_dir, name):
        test_fn = request.function
        if test_fn not in outcomes:
            plan_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_fn
            ]
            with ThreadPoolExecutor(max_workers=6) as pool:
                outcomes[test_fn] = {
                    n: pool.submit(check, spark, tables_dir, n) for n in plan_names
                }
        outcomes[test_fn][name].result()

    return run_check


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_sample_tables(verify, medium_tables, name):
    verify(matches_statement, medium_tables, name)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_cases(verify, odd_tables, name):
    assert (
        connect_duckdb(odd_tables).sql(load_statement(name)).fetchall()
    ), "the rows do not exercise this plan"
    verify(matches_statement, odd_tables, name)


@pytest.mark.parametrize("name", plain_reports.REPORTS)
def test_report_matches_python_reference_on_ties_and_thresholds(
    verify, boundary_tables, name
):
    verify(matches_plain_loops, boundary_tables, name)
