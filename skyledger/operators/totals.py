"""Flight, passenger and cargo totals.

Totals are additive: any function that accepts stages gives the same result on finer-grained totals. This lets
several analyses share one scan of the stages, and lets stored totals be updated incrementally with a new batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schema import (
    AIRPORT,
    CARGO,
    PASSENGERS,
    ROUTE,
    TOTAL_CARGO,
    TOTAL_FLIGHTS,
    TOTAL_PASSENGERS,
)
from skyledger.workspace import checkpoint

ALL_TOTALS = (TOTAL_FLIGHTS, TOTAL_PASSENGERS, TOTAL_CARGO)
_MEASURE_BY_TOTAL = {TOTAL_PASSENGERS: PASSENGERS, TOTAL_CARGO: CARGO}


def build_aggregates(df: DataFrame, totals: Sequence[str]) -> list[Column]:
    """Build the aggregate expression for each named total, over either stages or pre-aggregated totals."""
    input_columns = set(df.columns)

    def build_aggregate(total: str) -> Column:
        if total in input_columns:
            return F.sum(total)
        return (
            F.count("*") if total == TOTAL_FLIGHTS else F.sum(_MEASURE_BY_TOTAL[total])
        )

    return [build_aggregate(total).alias(total) for total in totals]


def totals_by(df: DataFrame, keys: Sequence[str | Column], *totals: str) -> DataFrame:
    """Aggregate the named totals (all three by default) by ``keys``. Null keys form their own group."""
    return df.groupBy(*keys).agg(*build_aggregates(df, totals or ALL_TOTALS))


def totals_by_grouping_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]], *totals: str
) -> list[DataFrame]:
    """Eagerly compute :func:`totals_by` for several grouping sets in a single pass."""
    keys = list(dict.fromkeys(key for key_set in key_sets for key in key_set))
    totals = totals or ALL_TOTALS
    grouped = df.groupingSets([list(key_set) for key_set in key_sets], *keys)
    totals_df = checkpoint(
        grouped.agg(F.grouping_id().alias("left_out"), *build_aggregates(df, totals))
    ).rows

    def get_grouping_id(key_set: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in key_set
        )

    return [
        totals_df.filter(F.col("left_out") == get_grouping_id(key_set)).select(
            *key_set, *totals
        )
        for key_set in key_sets
    ]


def grand_total(totals_df: DataFrame, column: str) -> Column:
    """Return the sum of a column as a scalar subquery, or 0 for empty input.

    Spark reuses the shuffle exchange of ``totals_df``, so the stages are not scanned again.
    """
    return totals_df.agg(F.coalesce(F.sum(column), F.lit(0))).scalar()


def explode_route_endpoints(df: DataFrame) -> DataFrame:
    """Explode each row into two in a single scan, with the origin and then the destination as the airport."""
    return df.withColumn(AIRPORT, F.explode(F.array(*ROUTE)))
