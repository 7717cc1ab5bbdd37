"""Test the DataFrame operators on multi-partition input against plain Python reference results."""

import itertools
import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.operators import series
from skyledger.operators.ordered import describe, with_next
from skyledger.operators.overlap import count_intersections
from skyledger.operators.ranking import add_row_numbers
from tests.support import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

fast_hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
key_value_pairs_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "a", "", None]), st.integers(-20, 60)),
    min_size=25,
)


def make_key_value_df(spark, pairs, value_column="value"):
    columns = {
        "key": pa.array([key for key, _ in pairs], pa.string()),
        value_column: pa.array([v for _, v in pairs], pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def group_values_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


@fast_hypothesis_settings
@given(key_value_pairs_strategy)
def test_row_numbers_and_running_sums_continue_across_range_partitions(spark, pairs):
    ranked = add_row_numbers(
        make_key_value_df(spark, pairs),
        [F.col("value")],
        within=["key"],
        running_sums={"so_far": "value"},
    )
    expected = [
        (row_number, key, value, sum(values[:row_number]))
        for key, values in group_values_by_key(pairs).items()
        for row_number, value in enumerate(values, 1)
    ]
    assert_same_rows(rows(ranked), expected)


def test_large_ranking_uses_multiple_partitions(spark):
    df = spark.range(20_000).withColumn("tied", F.col("id") % 2)
    ranked = add_row_numbers(df, [F.desc("tied"), F.col("id")]).withColumn(
        "task", F.spark_partition_id()
    )
    result = sorted(rows(ranked, "posicao", "id", "task"))
    assert [row[:2] for row in result] == list(
        enumerate([*range(1, 20_000, 2), *range(0, 20_000, 2)], 1)
    )
    assert len({row[2] for row in result}) > 2


@fast_hypothesis_settings
@given(key_value_pairs_strategy, st.integers(1, 30))
def test_with_next_finds_next_row_across_periods(spark, pairs, period):
    result = with_next(
        make_key_value_df(spark, pairs),
        "key",
        ["value"],
        F.floor(F.col("value") / period),
        ["value"],
    )
    expected = [
        (key, *pair)
        for key, values in group_values_by_key(pairs).items()
        for pair in itertools.pairwise(values)
    ]
    assert_same_rows(rows(result, "key", "value", "next.value"), expected)


@fast_hypothesis_settings
@given(key_value_pairs_strategy)
def test_medians_are_exact(spark, pairs):
    expected = [
        (key, len(v), statistics.mean(v), statistics.median(v))
        for key, v in group_values_by_key(pairs).items()
    ]
    assert_same_rows(
        rows(describe(make_key_value_df(spark, pairs), ["key"], "value")), expected
    )


@fast_hypothesis_settings
@given(key_value_pairs_strategy)
def test_runs_and_gaps_cover_filled_series_without_overlap(spark, pairs):
    pairs = sorted({(key, 24_000 + month) for key, month in pairs}, key=str)
    monthly = make_key_value_df(spark, pairs, series.MONTH_INDEX).withColumn(
        "amount", F.lit(1)
    )

    def expand_to_months(spans):
        return [
            (key, month)
            for key, start, end in rows(spans, "key", "start", "end")
            for month in range(start, end + 1)
        ]

    run_months = expand_to_months(series.find_consecutive_runs(monthly, ["key"]))
    gap_months = expand_to_months(series.find_gaps(monthly, ["key"]))
    assert_same_rows(run_months, pairs)
    assert_same_rows(
        rows(series.fill_missing_months(monthly, ["key"], "amount")),
        [(*p, 1) for p in run_months] + [(*p, 0) for p in gap_months],
    )
    assert len(run_months) + len(gap_months) == sum(
        values[-1] - values[0] + 1 for values in group_values_by_key(pairs).values()
    )


def test_intersections_span_multiple_bitmask_words(spark):
    rng = random.Random(3)
    item_sets = {
        f"o{i:03}": {0, *rng.sample(range(40), 3)} if i % 3 else {100 + i}
        for i in range(100)
    }
    memberships = [
        (1, owner, item) for owner, items in item_sets.items() for item in items
    ] * 2
    result = count_intersections(
        spark.createDataFrame(memberships, "year int, owner string, item int"),
        "owner",
        ["item"],
        "year",
    )
    expected = [
        (
            1,
            a,
            b,
            len(item_sets[a]),
            len(item_sets[b]),
            len(item_sets[a] & item_sets[b]),
        )
        for a, b in itertools.combinations(item_sets, 2)
        if item_sets[a] & item_sets[b]
    ]
    assert_same_rows(rows(result), expected)
