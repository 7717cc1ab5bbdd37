import pytest

from skyledger.llm import queries
from tests.llm.corpus import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.top_inner_products,
        queries.without_boilerplate,
        queries.benchmark_matches,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(spark, query, sample_dir)
