"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_table,
    get_physical_plan,
    run_duckdb_sql,
)
from tillcast.plans.catalog import all_queries, load_query_sql
from tillcast.session import settings

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_query_sql(query)]

# Physical operators that evaluate every pair of rows or serialize rows out of the JVM.
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "Python",
    "InPandas",
    "InArrow",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(spark, sample_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, sample_dir), load_query_sql(query), sample_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_tables_with_auto_broadcast_disabled(spark, odd_dir, name):
    query = QUERIES[name]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = query(spark, odd_dir)
        actual = result.toArrow()
    assert [
        operator
        for operator in UNWANTED_OPERATORS
        if operator in get_physical_plan(result)
    ] == []
    if name in QUERIES_WITH_SQL:
        assert_same_table(actual, run_duckdb_sql(load_query_sql(query), odd_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    query = QUERIES[name]
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(query(spark, empty_dir), load_query_sql(query), empty_dir)
    else:
        assert query(spark, empty_dir).collect() == []


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
