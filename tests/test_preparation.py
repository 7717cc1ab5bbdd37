import logging
import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger.operators import sampling
from skyledger.preparation import cleaning, filings, queries
from skyledger.schema import (
    AIRLINE,
    CARGO,
    CORE_COLUMNS,
    PASSENGERS,
    STAGE_CODE,
    STAGE_ID,
    STAGE_TYPES,
    YEAR,
)
from skyledger.sources import tables
from tests.invented import make_df, make_stage
from tests.plain_csv import select_columns
from tests.support import (
    assert_same_rows,
    read_commercial_stages,
    comparable,
    records,
    rows,
    read_table_records,
)


def is_plausible_count(count, expected):
    return abs(count - expected) <= 5 * math.sqrt(expected) + 5


def is_multiset_subset(sample, population):
    return not Counter(map(comparable, sample)) - Counter(map(comparable, population))


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned = cleaning.load_clean(spark, awkward_dir)
    assert_same_rows(rows(cleaning.clean(cleaned)), rows(cleaned))


def test_cleaning_preserves_unknown_columns_and_skips_missing_measures(spark):
    raw = spark.createDataFrame(
        [(0, None, None), (1, 5, "x")],
        f"{STAGE_CODE} int, {PASSENGERS} long, `a.b` string",
    )
    assert rows(cleaning.clean(raw)) == [(0, 0, None)]
    assert rows(cleaning.clean(raw.drop(PASSENGERS))) == [(0, None)]


def test_cleaning_fills_nan_and_keeps_negative_values(spark):
    raw = make_df(
        spark,
        [
            make_stage(cargo=float("nan"), passengers=None),
            make_stage(cargo=-1.0, passengers=-2),
        ],
    )
    assert rows(cleaning.clean(raw), PASSENGERS, CARGO) == [(0, 0.0), (-2, -1.0)]


def test_row_counts_are_logged(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "skyledger"):
        cleaned = queries.clean_stages(spark, awkward_dir)
        sample = queries.sample_stages(spark, awkward_dir)
    assert f"{len(rows(cleaned))} rows kept" in caplog.text
    assert f"{len(rows(sample))} rows drawn" in caplog.text


def test_latest_filing_does_not_merge_values_from_older_rows(spark):
    early = datetime(2020, 1, 1)
    late = datetime(2020, 1, 2)
    stages = [
        make_stage(id=1, passengers=9, filed=early),
        make_stage(id=1, passengers=None, filed=late),
        make_stage(id=1, passengers=99),
    ]
    assert rows(
        filings.get_latest_filings(make_df(spark, stages)), PASSENGERS, "filings"
    ) == [(None, 3)]


def test_filings_with_null_stage_id_are_quarantined(spark, awkward_dir, tmp_path):
    latest = queries.latest_filing_per_stage(
        spark, awkward_dir, str(tmp_path / "aside")
    )
    quarantined = rows(spark.read.parquet(str(tmp_path / "aside")), STAGE_ID)
    assert set(quarantined) == {(None,)}
    valid_count = sum(count for (count,) in rows(latest, "filings"))
    assert len(quarantined) + valid_count == len(
        read_table_records(awkward_dir, "flight_stages")
    )


def test_random_sample_is_unbiased_and_reproducible(spark, data_dir):
    population = read_table_records(data_dir, "flight_stages")
    sample = records(queries.sample_stages(spark, data_dir))
    assert is_multiset_subset(
        select_columns(sample, STAGE_TYPES), select_columns(population, STAGE_TYPES)
    )
    assert_same_rows(
        rows(queries.sample_stages(spark, data_dir)),
        select_columns(sample, STAGE_TYPES),
    )
    for column in (YEAR, AIRLINE, STAGE_CODE):
        sample_counts = Counter(row[column] for row in sample)
        for value, count in Counter(row[column] for row in population).items():
            assert is_plausible_count(sample_counts[value], 0.02 * count)


def test_random_sample_respects_fraction_and_seed(spark, awkward_dir):
    stages = tables.stages(spark, awkward_dir)
    assert sampling.random_sample(stages, 1).count() == stages.count()
    assert sampling.random_sample(stages, 0).count() == 0
    sample_a, sample_b = (
        rows(sampling.random_sample(stages, 0.3, seed), STAGE_ID) for seed in (1, 2)
    )
    assert sample_a != sample_b
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.random_sample(stages, 2)


def test_keyed_sample_is_independent_of_partitioning_and_nested_across_fractions(
    spark, sample_dir
):
    stages = tables.stages(spark, sample_dir).select(STAGE_ID)
    small_sample = rows(sampling.keyed_sample(stages))
    assert_same_rows(rows(sampling.keyed_sample(stages.repartition(5))), small_sample)
    assert set(small_sample) < set(rows(sampling.keyed_sample(stages, 0.1)))


def test_stratified_sample_takes_up_to_100_rows_per_airline(spark, data_dir):
    population = read_commercial_stages(data_dir)
    stratum_sizes = Counter(row[AIRLINE] for row in population)
    sample = records(queries.stratified_sample(spark, data_dir))
    assert Counter(row[AIRLINE] for row in sample) == {
        airline: min(100, size) for airline, size in stratum_sizes.items()
    }
    assert is_multiset_subset(
        select_columns(sample, CORE_COLUMNS), select_columns(population, CORE_COLUMNS)
    )
    for row in sample:
        size = stratum_sizes[row[AIRLINE]]
        assert (row["stratum_rows"], row["weight"]) == (
            size,
            pytest.approx(size / min(100, size)),
        )
    expected = Counter()
    for row in population:
        expected[row[YEAR]] += min(1, 100 / stratum_sizes[row[AIRLINE]])
    sample_counts = Counter(row[YEAR] for row in sample)
    assert all(
        is_plausible_count(sample_counts[year], count)
        for year, count in expected.items()
    )


def test_stratified_sample_is_uniform_within_dominant_stratum(spark):
    stages = spark.range(200_000, numPartitions=4).withColumn(
        AIRLINE, F.when(F.col("id") > 2, "HOT")
    )
    sampled_ids = [
        row_id for (row_id,) in rows(sampling.stratified_sample(stages, 400), "id")
    ]
    assert len(set(sampled_ids)) == 403
    assert all(
        is_plausible_count(count, 100)
        for count in Counter(row_id // 50_000 for row_id in sampled_ids).values()
    )


def test_estimates_totals_and_standard_errors_from_sample(spark):
    sample = make_df(
        spark,
        [
            make_stage(passengers=3),
            make_stage(passengers=-4),
            make_stage(airline=None, passengers=0),
        ],
    )
    assert_same_rows(
        rows(sampling.estimate_passengers(sample)),
        [("AAA", 2, -50, math.sqrt(2450 * 25)), (None, 1, 0, 0.0)],
    )


def test_estimates_are_within_five_standard_errors_of_true_totals(spark, larger_dir):
    population = read_commercial_stages(larger_dir)
    estimates = {
        row[AIRLINE]: row
        for row in records(queries.sample_scaled_estimates(spark, larger_dir))
    }
    for airline, size in Counter(row[AIRLINE] for row in population).items():
        if size >= 5_000:
            true_total = sum(
                row[PASSENGERS] or 0 for row in population if row[AIRLINE] == airline
            )
            assert (
                abs(estimates[airline]["estimated_passengers"] - true_total)
                <= 5 * estimates[airline]["standard_error"]
            )
