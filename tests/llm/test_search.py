import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.llm import search
from skyledger.llm.vectors import quantise
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, rows

QUERY_FILTER = "vec_id % 5 = 0"


def brute_force(vectors, k, metric):
    def score(a, b):
        dot_product = sum(x * y for x, y in zip(a, b))
        return (
            dot_product
            if metric == search.INNER_PRODUCT
            else 2 * dot_product - sum(x * x for x in a + b)
        )

    results = []
    for query_index, (query_id, query) in enumerate(vectors):
        if query_id % 5 == 0:
            ranked = sorted(
                (-score(query, candidate), i)
                for index, (i, candidate) in enumerate(vectors)
                if index != query_index
            )
            results += [
                (query_id, rank, i, -negated_score)
                for rank, (negated_score, i) in enumerate(ranked[:k], 1)
            ]
    return results


def table(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, embedding array<long>")


@pytest.mark.parametrize("metric", [search.INNER_PRODUCT, search.EUCLIDEAN])
@pytest.mark.parametrize("spread", [2, 10**8])
def test_block_search_matches_brute_force_with_ties_and_duplicates(
    spark, like_a_cluster, metric, spread
):
    rng = np.random.default_rng(3)
    vectors = [
        (i - 50, rng.integers(-spread, spread, rng.choice([0, 3, 40, 40])).tolist())
        for i in range(200)
    ]
    vectors += [(1000 + i, vectors[7][1]) for i in range(100)] + vectors[:12]
    input_df = with_conflicting_columns(table(spark, vectors))
    result_df = search.top_k(
        input_df, F.expr(QUERY_FILTER), 7, metric, query_block=25, candidate_block=90
    )
    assert_same_rows(rows(result_df), brute_force(vectors, 7, metric))


def test_ignores_invalid_vectors(spark):
    valid_rows = [(0, [0.5, -0.51]), (1, [1.0, 0.0]), (2, [])]
    invalid_rows = [
        (5, None),
        (10, [1.0, None]),
        (15, [math.nan]),
        (20, [math.inf]),
        (None, [1.0]),
    ]
    float_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    quantised_df = float_df.withColumn("embedding", quantise(F.col("embedding"), 64))
    assert sorted(rows(search.top_k(quantised_df, F.expr(QUERY_FILTER), 20))) == [
        (0, 1, 1, 2048),
        (0, 2, 2, 0),
    ]


def test_scores_large_norm_vectors_and_raises_on_int64_overflow(spark):
    large_vectors = [
        (0, [64, 0]),
        (1, [32, 0]),
        (2, [128 * 10**7, 0]),
        (20, [128 * 10**7, 64]),
        (25, [1, 2**55]),
    ]
    result_df = search.top_k(table(spark, large_vectors), F.expr(QUERY_FILTER), 20)
    assert_same_rows(
        rows(result_df), brute_force(large_vectors, 20, search.INNER_PRODUCT)
    )
    with pytest.raises(PySparkException, match="does not fit"):
        search.top_k(
            table(spark, [(0, [2**40]), (1, [-(2**40)])]), F.expr(QUERY_FILTER), 1
        ).collect()
    with pytest.raises(PySparkException, match="does not fit"):
        spark.range(1).select(quantise(F.array(F.lit(1e30)), 64)).collect()


def test_skips_low_norm_candidates_when_norms_vary():
    rng = np.random.default_rng(5)
    values = (
        rng.normal(0, 100, (20_000, 16)) * rng.lognormal(0, 1, (20_000, 1))
    ).astype(np.int64)
    row_ids = np.arange(len(values))
    tile = pa.table(
        {
            "row": row_ids,
            "vec_id": row_ids,
            "embedding": list(values),
            "asks": row_ids < 20,
        }
    )
    tile = tile.append_column("floor", pa.nulls(len(values), pa.int64()))
    pruner = search.CandidatePruner(search.INNER_PRODUCT)
    pruner.survivors = survivors_spy = Mock(wraps=pruner.survivors)
    scores = search.search_tile(tile, 5, pruner)["score"].to_numpy().reshape(20, 5)
    assert (scores == -np.sort(-values[:20] @ values[20:].T)[:, :5]).all()
    assert sum(
        len(call.args[1]) * len(call.args[3]) for call in survivors_spy.call_args_list
    ) < 0.1 * 20 * len(values)


@pytest.mark.parametrize(
    ("metric", "share"), [(search.INNER_PRODUCT, 0.1), (search.EUCLIDEAN, 0.4)]
)
def test_prunes_most_query_block_pairs_when_norms_vary(
    spark, monkeypatch, metric, share
):
    rng = np.random.default_rng(6)
    vectors = list(
        enumerate(
            (rng.normal(0, 100, (1_000, 4)) * rng.lognormal(0, 1.5, (1_000, 1)))
            .astype(int)
            .tolist()
        )
    )
    monkeypatch.setattr(
        search, "search_blocks", search_blocks_spy := Mock(wraps=search.search_blocks)
    )
    result_df = search.top_k(
        table(spark, vectors), F.expr(QUERY_FILTER), 3, metric, candidate_block=50
    )
    assert_same_rows(rows(result_df), brute_force(vectors, 3, metric))
    assert (
        sum(call.args[0].count() for call in search_blocks_spy.call_args_list)
        < share * 200 * 20
    )


@pytest.mark.parametrize("metric", [search.INNER_PRODUCT, search.EUCLIDEAN])
def test_searches_all_blocks_when_first_block_has_too_few_candidates(spark, metric):
    vectors = [(i, [(-3) ** i * min(i, 1), i]) for i in range(12)]
    result_df = search.top_k(
        table(spark, vectors), F.expr(QUERY_FILTER), 9, metric, candidate_block=2
    )
    assert_same_rows(rows(result_df), brute_force(vectors, 9, metric))


def test_routes_queries_to_blocks_with_equi_join(spark):
    plan = executed_plan(
        search.top_k(table(spark, [(0, [1]), (1, [2])]), F.expr(QUERY_FILTER), 1)
    )
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_pruner_mostly_skips_ineffective_resolution():
    values = np.random.default_rng(7).choice([-8, 8], (1_024, 64))
    block = search.VectorBlock(values)
    pruner = search.CandidatePruner(search.INNER_PRODUCT)
    for _ in range(8):
        pruner.survivors(
            block, np.arange(4), block, np.arange(1_024), np.full(4, 1_500)
        )
    assert (
        pruner.pruned[0] == 0 < pruner.pruned[-1] and 4 * pruner.met[0] == 8 * 4 * 1_024
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [(0, [1])], [(1, [1]), (2, [2])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, vectors):
    assert rows(search.top_k(table(spark, vectors), F.expr(QUERY_FILTER), 3)) == []


def test_bounds_prune_most_smooth_vectors_without_losing_top_k():
    values = np.random.default_rng(4).integers(-3, 4, (600, 64)).cumsum(axis=1)
    scores = -((values[:20, None] - values) ** 2).sum(axis=2)
    thresholds = np.sort(scores)[:, -10]
    block = search.VectorBlock(values)
    candidate_pairs = set(
        zip(
            *search.CandidatePruner(search.EUCLIDEAN).survivors(
                block, np.arange(20), block, np.arange(600), thresholds
            )
        )
    )
    assert (
        set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= candidate_pairs
        and len(candidate_pairs) < 0.05 * scores.size
    )
