"""Approximate aggregations using fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schema import (
    AIRCRAFT,
    AIRLINE,
    DESTINATION,
    ORIGIN,
    PASSENGERS,
    ROUTE,
    STAGE_ID,
    TOTAL_FLIGHTS,
    YEAR,
)

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_PRECISION = 14
_DISTINCT_COUNT_KEYS = {"routes": ROUTE, "aircraft": (AIRCRAFT,), "stages": (STAGE_ID,)}

# The count error of a frequent-items sketch with n counters is at most this factor * row count / n.
_COUNT_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def build_yearly_sketches(stages: DataFrame) -> DataFrame:
    """Build one row per non-null year with HyperLogLog sketches of its routes, aircraft and stage ids."""

    def build_sketch(columns: tuple[str, ...]) -> Column:
        all_not_null = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in columns)
        )
        return F.hll_sketch_agg(
            F.when(all_not_null, F.xxhash64(*columns)), _HLL_PRECISION
        )

    sketches = (
        build_sketch(columns).alias(name)
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    )
    return (
        stages.filter(F.isnotnull(YEAR))
        .groupBy(YEAR)
        .agg(F.count("*").alias(TOTAL_FLIGHTS), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per year, plus a rollup row with a null year covering all years.

    Takes the output of :func:`build_yearly_sketches` for one or more batches and does not read the stages.
    """
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_KEYS
    )
    return sketches.rollup(YEAR).agg(
        F.sum(TOTAL_FLIGHTS).alias(TOTAL_FLIGHTS), *estimates
    )


def passenger_quantiles(stages: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of passengers per stage for each airline.

    Expects stages whose null measures have not been filled, and excludes null passenger counts.
    """
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        PASSENGERS, [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    return (
        stages.filter(F.isnotnull(PASSENGERS))
        .groupBy(AIRLINE)
        .agg(F.count("*").alias(TOTAL_FLIGHTS), quantiles.alias("quantiles"))
        .select(
            AIRLINE,
            TOTAL_FLIGHTS,
            *(
                F.col("quantiles")[i].alias(f"p{pct}")
                for i, pct in enumerate(percentiles)
            ),
        )
    )


def frequent_routes(
    stages: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every route with at least ``min_share`` of all flights, and none below ``min_share - tolerance``.

    Each task keeps a fixed number of counters (a Misra-Gries sketch). Sketches are merged in two steps, so
    the final task receives at most a few hundred of them regardless of the number of input partitions.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("The tolerance must be positive and smaller than the share.")
    threshold = min_share - tolerance / 2
    num_counters = math.ceil(_COUNT_ERROR_FACTOR / (tolerance / 2))
    max_results = math.ceil(1 / (min_share - tolerance))

    # The sketch takes a single column. Prefix the route key with the origin's length to avoid collisions.
    route_key = F.concat_ws(":", F.length(ORIGIN), F.concat(ORIGIN, DESTINATION))
    partial_sketches = (
        stages.dropna(subset=list(ROUTE))
        .select(
            route_key.alias("route"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {num_counters})").alias("sketch"),
            F.count("*").alias("flights"),
        )
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would fail merging zero sketches.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("flights").alias("flights"),
    )
    origin_length = F.substring_index("item", ":", 1).cast("int")
    airport_codes = F.substr("item", F.instr("item", ":") + 1)
    return (
        merged.select(
            "flights", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})"))
        )
        .filter(F.col("count") >= threshold * F.col("flights"))
        .select(
            F.left(airport_codes, origin_length).alias(ORIGIN),
            F.substr(airport_codes, origin_length + 1).alias(DESTINATION),
            F.col("count").alias("estimated_flights"),
        )
    )
