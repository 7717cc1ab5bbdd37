"""Check every query that has a SQL equivalent against DuckDB on realistic, edge-case and empty tables."""

import pytest

from skyledger.cli import available_queries
from tests.support import assert_matches_sql, sql_path

QUERIES_WITH_SQL = {
    name: query
    for name, query in available_queries().items()
    if sql_path(query).exists()
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, QUERIES_WITH_SQL[name], data_dir)
