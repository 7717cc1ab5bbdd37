import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.cover_tree import BASE, CoverTree, RangeQueries, Rows
from skyledger.llm.negatives import TilingConfig, mine_hard_negatives
from skyledger.llm.vectors import TopKCandidates, quantise
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, read_table_records
from tests.support import assert_same_rows, rows

ANCHOR_FILTER = "vec_id % 10 = 0"


def brute_force(vectors, num_positives, num_negatives, every=10):
    triplets = []
    for row_index, (anchor_id, anchor, label) in enumerate(vectors):
        if anchor_id % every:
            continue
        candidates = vectors[:row_index] + vectors[row_index + 1 :]
        scored = sorted(
            (
                -sum(x * y for x, y in zip(anchor, candidate)),
                i,
                candidate_label == label,
            )
            for i, candidate, candidate_label in candidates
        )
        for negated_positive_score, positive_id, _ in [
            entry for entry in scored if entry[2]
        ][:num_positives]:
            negatives = [
                (i, -negated_score)
                for negated_score, i, same_label in scored
                if not same_label
                and -30 * negated_positive_score
                <= -100 * negated_score
                <= -90 * negated_positive_score
            ]
            for rank, (i, score) in enumerate(negatives[:num_negatives], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, i, -negated_positive_score, score)
                )
    return triplets


def table(spark, vectors, element_type="long"):
    return spark.createDataFrame(
        vectors, f"vec_id long, embedding array<{element_type}>, label int"
    )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1_000, (40, 12)) * rng.uniform(0.3, 1, (40, 1))
    values = (
        centres[rng.integers(40, size=4_000)] + rng.normal(0, 15, (4_000, 12))
    ).astype(np.int64)
    return CoverTree.from_bytes(
        CoverTree.of(
            Rows(values, *[np.arange(4_000)] * 2, np.arange(4_000) % 3)
        ).to_bytes()
    )


@pytest.mark.parametrize(
    "spread",
    [2, 300, 10**8, 6 * 10**8],
    ids=["ties", "doubles", "longs", "near overflow"],
)
def test_tiled_mining_matches_brute_force_with_ties_and_duplicates(
    spark, like_a_cluster, spread
):
    rng = np.random.default_rng(3)
    vectors = [
        (
            i - 50,
            rng.integers(-spread, spread, rng.choice([0, 3, 3, 30])).tolist(),
            i % 3,
        )
        for i in range(400)
    ]
    vectors += [(1000 + i, [spread, 1, -1], i % 2) for i in range(200)] + vectors[:12]
    input_df = table(spark, vectors).select(
        "*",
        *(F.lit(0).alias(name) for name in CONFLICTING_COLUMN_NAMES if name != "label"),
    )
    result_df = mine_hard_negatives(
        input_df,
        F.expr(ANCHOR_FILTER),
        3,
        4,
        tiling=TilingConfig(tree_rows=40, task_components=3_000),
    )
    assert_same_rows(rows(result_df), brute_force(vectors, 3, 4))


def test_hard_negatives_query_matches_brute_force(spark, sample_dir):
    input_rows = read_table_records(sample_dir, "embeddings")
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]], row["label"])
        for row in input_rows
    ]
    assert_same_rows(
        rows(queries.hard_negatives(spark, sample_dir)),
        brute_force(vectors, 5, 10, every=100),
    )


def test_score_range_is_inclusive_and_invalid_rows_are_ignored(spark):
    valid_rows = [(0, [1.0], 1), (1, [100.0], 1), (2, [30.0], 2), (3, [90.9], 2)]
    valid_rows += [(i, [float(i)], 2) for i in (29, 31, 91)]
    invalid_rows = [
        (4, None, 2),
        (5, [50.0, None], 2),
        (6, [50.0, math.nan], 2),
        (7, [math.inf], 1),
        (8, [50.0], None),
    ]
    float_df = table(spark, [*valid_rows, *invalid_rows, (None, [50.0], 2)], "float")
    result_df = mine_hard_negatives(
        float_df.withColumn("embedding", quantise(F.col("embedding"), 1)),
        F.expr(ANCHOR_FILTER),
    )
    assert sorted(rows(result_df)) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 31, 100, 31),
        (0, 1, 3, 2, 100, 30),
    ]


@pytest.mark.parametrize(
    "vectors",
    [
        [],
        [(1, [1], 1)],
        [(0, [1], 1), (1, [1], 2)],
        [(0, [1], 1), (1, [-9], 1), (2, [-5], 2)],
    ],
)
def test_returns_no_rows_without_valid_triplets(spark, vectors):
    assert rows(mine_hard_negatives(table(spark, vectors), F.expr(ANCHOR_FILTER))) == []


def test_raises_when_score_overflows_int64(spark):
    with pytest.raises(PySparkException, match="does not fit"):
        mine_hard_negatives(
            table(spark, [(0, [2**40], 1), (1, [2**40], 1)]), F.expr(ANCHOR_FILTER)
        ).collect()


def test_cover_tree_nodes_cover_descendants_and_radii_shrink_per_level(clustered):
    norms = np.linalg.norm(clustered.values.astype(float), axis=1)
    points = (
        np.column_stack([clustered.values, np.sqrt(norms.max() ** 2 - norms**2)])
        / norms.max()
    )

    def validate_subtree(node):
        children = range(clustered.children[node], clustered.children[node + 1])
        members = [
            *range(clustered.leaves[node], clustered.leaves[node + 1]),
            *sum(map(validate_subtree, children), []),
        ]
        assert (
            points[members] @ points[clustered.centres[node]]
            >= math.cos(clustered.radii[node]) - 1e-9
        ).all()
        assert (clustered.radii[children] <= clustered.radii[node] / BASE + 1e-9).all()
        return members

    assert sorted(validate_subtree(0)) == list(range(4_000))


@pytest.mark.parametrize(
    "window", [(-(10**9), 10**9), (10**5, 10**6)], ids=["open", "narrow"]
)
def test_bounds_prune_most_clustered_vectors_without_losing_top_k(clustered, window):
    values = clustered.values.astype(np.int64)
    query_rows = Rows(
        values[::40],
        clustered.numbers[::40],
        clustered.ids[::40],
        clustered.labels[::40],
    )
    top_k = TopKCandidates(100, 10)
    score_bounds = (np.full(100, bound) for bound in window)
    num_verified = clustered.search(
        RangeQueries(*vars(query_rows).values(), *score_bounds, same_label=False), top_k
    )
    for query_index, scores in enumerate(query_rows.values @ values.T):
        is_eligible = (
            (clustered.labels != query_rows.labels[query_index])
            & (scores >= window[0])
            & (scores <= window[1])
        )
        assert top_k.ids[query_index].tolist() == [
            i
            for _, i in sorted(zip(-scores[is_eligible], clustered.ids[is_eligible]))[
                :10
            ]
        ]
    assert num_verified < 0.15 * 100 * 4_000
