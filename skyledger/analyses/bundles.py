"""Bundles of related analyses computed from a single scan of the stages."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analyses import traffic
from skyledger.operators.ranking import descending_order, add_row_numbers
from skyledger.operators.totals import totals_by_grouping_sets
from skyledger.schema import (
    AIRLINE,
    AIRPORT,
    MARKET_SHARE,
    MONTH,
    NATURE,
    POSITION,
    ROUTE,
    TOTAL_CARGO,
    TOTAL_FLIGHTS,
    TOTAL_PASSENGERS,
    YEAR,
)

# Every bundled analysis can be derived from the aggregates of these two grouping sets.
_SHARED_GROUPING_KEYS = ((AIRLINE, YEAR, MONTH, NATURE), ROUTE)

_EXPLORATION_KEYS = {
    "passengers_by_airline": [AIRLINE],
    "top_routes": ROUTE,
    "yearly_traffic": [YEAR],
    "monthly_seasonality": [MONTH],
    "nature_distribution": [NATURE],
    "top_airports": [AIRPORT],
    "market_share": [AIRLINE],
}

_REPORT_KEYS_AND_METRIC = {
    "airlines": ([AIRLINE], TOTAL_PASSENGERS),
    "routes": (ROUTE, TOTAL_PASSENGERS),
    "years": ([YEAR], TOTAL_PASSENGERS),
    "months": ([MONTH], TOTAL_PASSENGERS),
    "natures": ([NATURE], TOTAL_PASSENGERS),
    "airports": ([AIRPORT], TOTAL_PASSENGERS),
    "share": ([AIRLINE], TOTAL_PASSENGERS),
    "cargo": ([AIRLINE], TOTAL_CARGO),
    "period": ([YEAR, MONTH], TOTAL_PASSENGERS),
    "summary": ([], "total_registros"),
}


def run_exploratory_analyses(stages: DataFrame) -> dict[str, DataFrame]:
    """Return the seven exploratory analyses, keyed by name. Null keys are kept as separate groups."""
    markets, routes = totals_by_grouping_sets(
        stages, _SHARED_GROUPING_KEYS, TOTAL_FLIGHTS, TOTAL_PASSENGERS
    )
    return {
        "passengers_by_airline": traffic.passengers_by_airline(markets),
        "top_routes": traffic.top_routes(routes),
        "yearly_traffic": traffic.yearly_traffic(markets),
        "monthly_seasonality": traffic.monthly_seasonality(markets),
        "nature_distribution": traffic.nature_distribution(markets),
        "top_airports": traffic.top_airports(routes),
        "market_share": traffic.market_share(markets),
    }


def report(stages: DataFrame) -> dict[str, DataFrame]:
    """Return the ten report tables, keyed by name and labelled for charting. Null periods and natures are excluded."""
    markets, routes = totals_by_grouping_sets(stages, _SHARED_GROUPING_KEYS)
    markets_and_routes = markets.unionByName(
        routes.select(*ROUTE), allowMissingColumns=True
    )
    return {
        "airlines": traffic.top_airlines(markets),
        "routes": traffic.top_routes_labeled(routes),
        "years": traffic.yearly_traffic_known(markets),
        "months": traffic.monthly_seasonality_named(markets),
        "natures": traffic.nature_shares(markets),
        "airports": traffic.top_airports(routes),
        "share": traffic.market_share_with_others(markets),
        "cargo": traffic.top_cargo_airlines(markets),
        "period": traffic.period_monthly_traffic(markets),
        "summary": traffic.dataset_summary(markets_and_routes),
    }


def union_exploration_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of :func:`run_exploratory_analyses`, numbering the rows within each analysis."""
    parts = []
    for name, keys in _EXPLORATION_KEYS.items():
        result = results[name]
        metrics = [
            column
            for column in (TOTAL_PASSENGERS, TOTAL_FLIGHTS, MARKET_SHARE)
            if column in result.columns
        ]
        time_expr = keys[0] if keys[0] in (YEAR, MONTH) else "0"
        parts.append(
            result.selectExpr(
                f"'{name}' AS analysis",
                f"{time_expr} AS time",
                *_string_key_exprs(keys),
                *metrics,
            )
        )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
    order = [
        F.asc_nulls_first("time"),
        *descending_order(TOTAL_PASSENGERS, ["key_1", "key_2"]),
    ]
    return add_row_numbers(combined, order, within=["analysis"]).select(
        "analysis",
        F.col(POSITION).cast("int"),
        "key_1",
        "key_2",
        TOTAL_PASSENGERS,
        TOTAL_FLIGHTS,
        MARKET_SHARE,
    )


def union_report_results(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the primary metric of each :func:`report` table into one long-format table for export."""
    parts = [
        reports[name].selectExpr(
            f"'{name}' AS report",
            *_string_key_exprs(keys),
            f"CAST({metric} AS double) AS valor",
        )
        for name, (keys, metric) in _REPORT_KEYS_AND_METRIC.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _string_key_exprs(keys: Sequence[str]) -> list[str]:
    first, second, *_ = *keys, "NULL", "NULL"
    return [f"CAST({first} AS string) AS key_1", f"CAST({second} AS string) AS key_2"]
