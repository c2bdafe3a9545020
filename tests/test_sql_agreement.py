"""Check that every query with reference SQL matches DuckDB's result on the same tables."""

import pytest

from dockcast.plans.catalog import discover_queries, get_reference_sql
from tests.support.comparing import assert_same_rows, connect_duckdb


@pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if get_reference_sql(query)],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = connect_duckdb(data_dir).sql(get_reference_sql(query)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir).toArrow(), expected)
