"""Compare each query with its reference SQL, where one exists, on typical, edge-case and empty tables."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from logstrata.registry import PACKAGES, get_queries
from tests.compare import assert_matches_sql, run_sql
from tests.plans import UNSCALABLE_PLAN_PATTERN, get_physical_plan, recorded_plans

STATEMENTS = {
    name: statement
    for package in PACKAGES
    if find_spec(f"logstrata.{package}.sql")
    for name in get_queries(package)
    if (
        statement := getattr(
            import_module(f"logstrata.{package}.sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_with_scalable_plan(spark, data_dir, name):
    with recorded_plans() as plans:
        result_df = get_queries()[name](spark, data_dir)
    assert [
        plan
        for plan in (*plans, get_physical_plan(result_df))
        if re.search(UNSCALABLE_PLAN_PATTERN, plan)
    ] == []
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])


def test_all_reference_sql_returns_rows_on_edge_case_tables(awkward_dir):
    assert [
        name
        for name, statement in STATEMENTS.items()
        if not run_sql(awkward_dir, statement)[1]
    ] == []
