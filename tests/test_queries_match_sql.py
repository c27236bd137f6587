"""Check that every query with an exact result matches its reference SQL on realistic and edge-case data."""

import pytest

from serieslake.catalog import QUERIES
from serieslake.definitions import has_sql, build_query_sql
from tests.builders import get_physical_plan
from tests.comparison import assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if has_sql(query)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_data(spark, small_dir, name):
    query = QUERIES[name]
    assert_same_table(
        query(spark, small_dir).toArrow(), run_sql(build_query_sql(query), small_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_scalable_plans(
    spark, awkward_dir, as_on_large_data, stored_plans, name
):
    query = QUERIES[name]
    result = query(spark, awkward_dir)
    expected = run_sql(build_query_sql(query), awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(result.toArrow(), expected)

    plans = "".join([*stored_plans, get_physical_plan(result)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]
