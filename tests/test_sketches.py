"""Tests that compare sketch estimates with exact results."""

import bisect
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from skyledger.analyses import queries, sketches
from skyledger.preparation.cleaning import load_commercial
from skyledger.schema import (
    AIRCRAFT,
    AIRLINE,
    DESTINATION,
    ORIGIN,
    PASSENGERS,
    ROUTE,
    STAGE_ID,
    YEAR,
)
from tests.plain_csv import select_columns
from tests.support import read_commercial_stages, rows


def assert_distinct_counts(result, stages):
    stages_with_year = [row for row in stages if row[YEAR] is not None]
    years = {row[YEAR] for row in stages_with_year}
    assert {row[0] for row in result} == (years | {None} if years else set())
    for year, flights, *estimates in result:
        group = [row for row in stages_with_year if year in (None, row[YEAR])]
        assert flights == len(group)
        for columns, estimate in zip((ROUTE, [AIRCRAFT], [STAGE_ID]), estimates):
            exact = len(
                {
                    values
                    for values in select_columns(group, columns)
                    if None not in values
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_frequent_routes(result, exact_counts):
    total_flights = exact_counts.total()
    estimates = {
        (origin, destination): estimate for origin, destination, estimate in result
    }
    assert len(estimates) == len(result)
    assert {
        route for route, count in exact_counts.items() if count >= 0.005 * total_flights
    } <= set(estimates)
    for route, estimate in estimates.items():
        assert exact_counts[route] >= 0.004 * total_flights
        assert abs(estimate - exact_counts[route]) <= 0.001 * total_flights


def test_distinct_counts_are_within_tolerance(spark, data_dir):
    assert_distinct_counts(
        rows(queries.approx_distinct_by_year(spark, data_dir)),
        read_commercial_stages(data_dir),
    )


def test_sketches_from_two_batches_can_be_merged(spark, sample_dir):
    stages = load_commercial(spark, sample_dir)
    in_first_batch = F.col(AIRLINE).eqNullSafe("YLS")
    first, second = (
        sketches.build_yearly_sketches(stages.filter(condition))
        for condition in (in_first_batch, ~in_first_batch)
    )
    assert_distinct_counts(
        rows(sketches.estimate_distinct_counts(first.unionByName(second))),
        read_commercial_stages(sample_dir),
    )


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    values_by_airline = defaultdict(list)
    for airline, passengers in select_columns(
        read_commercial_stages(data_dir), [AIRLINE, PASSENGERS]
    ):
        if passengers is not None:
            bisect.insort(values_by_airline[airline], passengers)
    result = rows(queries.approx_passenger_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        airline: len(values) for airline, values in values_by_airline.items()
    }
    for airline, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect.bisect_left(values_by_airline[airline], estimate) + 1
            max_rank = bisect.bisect_right(values_by_airline[airline], estimate)
            assert (
                min_rank <= max_rank
                and min_rank - 0.01 * count - 1
                <= quantile * count
                <= max_rank + 0.01 * count + 1
            )


def test_frequent_routes_are_found(spark, data_dir):
    exact_counts = Counter(
        route
        for route in select_columns(read_commercial_stages(data_dir), ROUTE)
        if None not in route
    )
    assert_frequent_routes(
        rows(queries.approx_frequent_routes(spark, data_dir)), exact_counts
    )


def test_frequent_routes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    heavy_hitter_cases = "WHEN id < 1510 THEN 'first' WHEN id >= 298490 THEN 'last' WHEN id % 260 = 0 THEN 'too rare'"
    stages = spark.range(300_000, numPartitions=3).selectExpr(
        f"CASE {heavy_hitter_cases} WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS {ORIGIN}",
        f"'Y' AS {DESTINATION}",
    )
    result = rows(sketches.frequent_routes(stages))
    assert {row[0] for row in result} == {"first", "last", "hot"}
    assert_frequent_routes(result, Counter(rows(stages)))
