"""Route analyses: rankings, traffic distribution and service periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analyses.traffic import TOP_ROWS
from skyledger.functions.calendar import month_span
from skyledger.functions.ratios import percent
from skyledger.functions.routes import airport_pair, has_distinct_endpoints
from skyledger.operators.ranking import (
    descending_order,
    rank_by_measure,
    add_row_numbers,
)
from skyledger.operators.series import (
    aggregate_monthly,
    find_consecutive_runs,
    previous_year_value,
)
from skyledger.operators.totals import grand_total, totals_by
from skyledger.schema import (
    AIRLINE,
    CARGO,
    DESTINATION,
    ORIGIN,
    PASSENGERS,
    POSITION,
    ROUTE,
    TOTAL_FLIGHTS,
    TOTAL_PASSENGERS,
    YEAR,
)


def top_per_year(stages: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the ``k`` busiest routes per year, each with its previous-year rank among all routes."""
    yearly_totals = totals_by(
        stages.dropna(subset=[YEAR, *ROUTE]), [YEAR, *ROUTE], TOTAL_PASSENGERS
    )
    return (
        rank_by_measure(yearly_totals, TOTAL_PASSENGERS, ROUTE, within=[YEAR])
        .select(
            YEAR,
            POSITION,
            *ROUTE,
            TOTAL_PASSENGERS,
            previous_year_value(F.col(POSITION), ROUTE).alias("previous_posicao")
        )
        .filter(F.col(POSITION) <= k)
    )


def cumulative_share(stages: DataFrame) -> DataFrame:
    """Rank all routes with passengers and compute the cumulative share of traffic up to and including each."""
    route_totals = totals_by(stages.dropna(subset=list(ROUTE)), ROUTE, TOTAL_PASSENGERS)
    ranked = add_row_numbers(
        route_totals.filter(F.col(TOTAL_PASSENGERS) > 0),
        descending_order(TOTAL_PASSENGERS, ROUTE),
        running_sums={"carried": TOTAL_PASSENGERS},
    )
    share = percent(F.col("carried"), grand_total(ranked, TOTAL_PASSENGERS))
    return ranked.select(
        POSITION, *ROUTE, TOTAL_PASSENGERS, share.alias("cumulative_pct")
    )


def service_spells(stages: DataFrame) -> DataFrame:
    """Find runs of consecutive months of service per airline and route. A one-month gap ends a run."""
    group_keys = [AIRLINE, *ROUTE]
    metrics = (TOTAL_FLIGHTS, TOTAL_PASSENGERS)
    runs = find_consecutive_runs(
        aggregate_monthly(stages, group_keys, *metrics), group_keys, *metrics
    )
    return runs.select(*group_keys, *month_span(F.col("start"), F.col("end")), *metrics)


def pair_balance(stages: DataFrame) -> DataFrame:
    """Aggregate passengers and cargo by airport pair, with separate columns for ``a`` to ``b`` and ``b`` to ``a``."""
    is_outbound = F.col(ORIGIN) < F.col(DESTINATION)

    def sum_if(measure: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(measure)).otherwise(0))

    return (
        stages.filter(has_distinct_endpoints())
        .groupBy(*airport_pair())
        .agg(
            F.count("*").alias(TOTAL_FLIGHTS),
            sum_if(PASSENGERS, is_outbound).alias("passengers_ab"),
            sum_if(PASSENGERS, ~is_outbound).alias("passengers_ba"),
            sum_if(CARGO, is_outbound).alias("cargo_ab"),
            sum_if(CARGO, ~is_outbound).alias("cargo_ba"),
        )
    )
