import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.mixing import cycling_weights, named_weights, solve_mix
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    read_table_records,
    with_conflicting_columns,
    split_words,
)
from tests.plain_csv import select_columns
from tests.support import assert_same_rows, executed_plan, records, rows


def expected_targets(sizes):
    """Compute targets with cycling weights 5, 2, 1, capping each source at 3x its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_is_balanced(report, input_rows):
    assert_same_rows(
        select_columns(report, ["doc_id", "size"]),
        [(i, len(split_words(text))) for i, text, _ in input_rows],
    )
    by_source = defaultdict(list)
    for row in report:
        by_source[row["source"]].append(row)
        assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
        assert row["taken"] == row["copies"] * row["size"]
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=1e-5, abs=1e-5
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )


def make_skewed_records():
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["B", "a", "a", "é", "😀", "￿", "", None]
    random_rows = [
        (100 + n, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for n in range(600)
    ]
    return [*random_rows, (1, "tiny source", "0"), (2, "", "wordless")]


def test_source_mix_meets_targets_on_sample_corpus(spark, sample_dir):
    input_rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_table_records(sample_dir, "documents")
    ]
    report_df = queries.source_mix(spark, sample_dir)
    assert_is_balanced(records(report_df), input_rows)
    relative_error_df = report_df.groupBy("source", "target").agg(
        F.abs(F.sum("taken") / F.col("target") - 1).alias("share")
    )
    assert max(rows(relative_error_df, "share")) < (0.01,)
    assert "Python" not in executed_plan(report_df)


def test_sampling_rates_are_exponential_in_size_and_independent_of_partitioning(
    spark, request
):
    docs_df = documents(spark, make_skewed_records())
    report = records(solve_mix(docs_df, cycling_weights([5, 2, 1])).report())
    assert_is_balanced(report, make_skewed_records())
    tilts = [
        math.log(row["rate"]) / row["size"]
        for row in report
        if row["source"] == "hot" and row["size"]
    ]
    assert min(tilts) == pytest.approx(max(tilts)) and max(tilts) < 0

    request.getfixturevalue("like_a_cluster")
    repartitioned_report = records(
        solve_mix(docs_df.repartition(7), cycling_weights([5, 2, 1])).report()
    )
    assert sorted(repartitioned_report, key=lambda row: row["doc_id"]) == sorted(
        report, key=lambda row: row["doc_id"]
    )


def test_apply_matches_reported_copy_counts_on_edge_cases(spark):
    input_rows = make_edge_case_records() + make_skewed_records()[:60]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    mix = solve_mix(docs_df, cycling_weights([5, 2, 1]))
    report = records(mix.report())
    mixed_df = mix.apply(docs_df)
    assert_is_balanced(report, input_rows)
    assert mixed_df.columns == docs_df.columns
    copy_counts = Counter(
        (doc_id, len(split_words(text)))
        for doc_id, text in rows(mixed_df, "doc_id", "text")
    )
    assert copy_counts == Counter(
        (row["doc_id"], row["size"]) for row in report for _ in range(row["copies"])
    )


def test_named_weights_with_length_independent_sampling_rates(spark):
    mix = solve_mix(
        documents(spark, make_skewed_records()),
        named_weights({"hot": 9, None: 1}),
        share=0.5,
        length_power=0,
    )
    report = [row for row in records(mix.report()) if row["size"]]
    total_size = sum(row["size"] for row in report)
    rates = {row["source"]: row["rate"] for row in report}
    assert all(row["rate"] == rates[row["source"]] for row in report)
    assert {source for source, rate in rates.items() if rate} == {"hot", None}
    assert sum(
        row["taken"] for row in report if row["source"] == "hot"
    ) == pytest.approx(0.45 * total_size, rel=0.03)


@pytest.mark.parametrize(
    "given", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_samples_no_rows(spark, given):
    mix = solve_mix(documents(spark, given), cycling_weights([1]))
    assert rows(mix.report(), "target", "taken") == [(0.0, 0)] * len(given)
    assert rows(mix.apply(documents(spark, given))) == []


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weight"):
        solve_mix(documents(spark, [(1, "word")]), named_weights({"web": -1}))
