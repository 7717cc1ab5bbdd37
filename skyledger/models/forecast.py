"""Forecast a year of monthly departing passengers for every airport.

An airport's forecast is the projected network total, times the airport's recent share of it, times its
seasonal profile. A small airport's profile is shrunk towards the network's, and its forecast is reduced by
a fraction of a planeload (mean passengers per flight), because its typical month is below its mean. The
smoothing factor and planeload offset are tuned by backtesting on the last known year.
"""

import itertools
import statistics
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.calendar import is_in_year_range
from skyledger.operators.totals import totals_by
from skyledger.schema import (
    FIRST_YEAR,
    LAST_YEAR,
    MONTH,
    ORIGIN,
    TOTAL_FLIGHTS,
    TOTAL_PASSENGERS,
    YEAR,
)
from skyledger.workspace import checkpoint

ACTUAL = "actual_passengers"
PREVIOUS = "previous_passengers"
FORECAST = "forecast_passengers"

# Hyperparameter grid: the weight of a year relative to the next one, and the planeloads to subtract.
# The first value of each is the default when there is no history to backtest on.
_SMOOTHING_FACTORS = {"medium": 0.4, "short": 0.1, "long": 0.7}
_PLANELOAD_OFFSETS = (0.4, 0.0, 0.8)

# The flight count at which an airport's own seasonal profile has the same weight as the network's.
_SEASONAL_PRIOR_FLIGHTS = 200
_GROWTH_YEARS = 10


@dataclass(frozen=True)
class Forecast:
    """Twelve rows per airport, with the total absolute error of the model and of a seasonal naive baseline."""

    months: DataFrame
    model_error: float
    repeat_error: float


def forecast_year(stages: DataFrame, year: int = LAST_YEAR) -> Forecast:
    """Forecast ``year`` using only earlier years, for each origin with flights in the previous year."""
    valid_stages = stages.filter(
        is_in_year_range(FIRST_YEAR, year) & F.isnotnull(ORIGIN)
    )
    monthly = checkpoint(
        totals_by(valid_stages, [ORIGIN, YEAR, MONTH], TOTAL_FLIGHTS, TOTAL_PASSENGERS)
    ).rows
    # Safe to collect: at most twelve rows per year.
    network_totals = totals_by(monthly, [YEAR, MONTH], TOTAL_PASSENGERS).collect()

    candidates = [
        _forecast_expr(*params)
        for params in itertools.product(_SMOOTHING_FACTORS, _PLANELOAD_OFFSETS)
    ]
    backtest = _build_forecast_features(
        monthly, _NetworkHistory(network_totals, year - 1)
    )
    errors = [
        round(error, 3)
        for error in backtest.agg(*map(_total_absolute_error, candidates)).first()
    ]
    best = candidates[errors.index(min(errors))]

    forecasts = checkpoint(
        _build_forecast_features(monthly, _NetworkHistory(network_totals, year)).select(
            ORIGIN, MONTH, ACTUAL, PREVIOUS, best.alias(FORECAST)
        ),
        model=_total_absolute_error(F.col(FORECAST)),
        repeat=_total_absolute_error(F.col(PREVIOUS)),
    )
    return Forecast(
        forecasts.rows, forecasts.metrics["model"], forecasts.metrics["repeat"]
    )


class _NetworkHistory:
    """Network-wide passenger totals for the years before ``year``."""

    def __init__(self, monthly_totals: Sequence[Row], year: int):
        self.year = year
        self._yearly: Counter[int] = Counter()
        self._monthly: Counter[int] = Counter()
        for past_year, month, passengers in monthly_totals:
            if past_year < year and passengers > 0:
                self._yearly[past_year] += passengers
                self._monthly[month] += passengers

    def pattern(self) -> list[float]:
        """Return each calendar month's share of total passengers."""
        return [
            self._monthly[month] / (self._monthly.total() or 1)
            for month in range(1, 13)
        ]

    def scale(self, smoothing_factor: float) -> float:
        """Return the ratio of projected passengers in ``year`` to the exponentially weighted historical total.

        The projection uses the median of recent year-over-year growth, which is robust to a collapse and rebound.
        """
        recent_years = (
            past
            for past in range(self.year - _GROWTH_YEARS, self.year)
            if self._yearly[past - 1]
        )
        growth = statistics.median(
            [self._yearly[past] / self._yearly[past - 1] for past in recent_years]
            or [1]
        )
        weighted_total = sum(
            total * smoothing_factor ** (self.year - 1 - past)
            for past, total in sorted(self._yearly.items())
        )
        return self._yearly[self.year - 1] * growth / (weighted_total or 1)


def _total_absolute_error(forecast: Column) -> Column:
    return F.coalesce(F.sum(F.abs(forecast - F.col(ACTUAL))), F.lit(0))


def _forecast_expr(smoothing_name: str, planeload_offset: float) -> Column:
    return F.expr(
        f"greatest(level_{smoothing_name} * pattern - {planeload_offset}D * planeload, 0D)"
    )


def _build_forecast_features(monthly: DataFrame, network: _NetworkHistory) -> DataFrame:
    """Build one row per origin and month of ``network.year``, with actuals and features from earlier years."""
    year = network.year

    def build_level_expr(name: str) -> Column:
        weighted_total = f"sum({TOTAL_PASSENGERS} * pow({_SMOOTHING_FACTORS[name]}D, {year - 1} - {YEAR}))"
        return F.expr(
            f"round({weighted_total} * {network.scale(_SMOOTHING_FACTORS[name])}D, 6) AS level_{name}"
        )

    origins = (
        monthly.filter(F.col(YEAR) < year)
        .groupBy(ORIGIN)
        .agg(
            F.max(YEAR).alias("last_year"),
            F.sum(TOTAL_PASSENGERS).alias("passengers"),
            F.sum(TOTAL_FLIGHTS).alias("flights"),
            *map(build_level_expr, _SMOOTHING_FACTORS),
        )
        .filter(F.col("last_year") == year - 1)
    )
    periods = {ACTUAL: f"= {year}", PREVIOUS: f"= {year - 1}", "history": f"< {year}"}
    period_totals = monthly.groupBy(ORIGIN, MONTH).agg(
        *(
            F.expr(f"sum(IF({YEAR} {period}, {TOTAL_PASSENGERS}, 0)) AS {name}")
            for name, period in periods.items()
        )
    )
    airport_pattern = "IF(passengers > 0, history / passengers, usual)"
    return (
        origins.select(
            "*", F.posexplode(F.lit(network.pattern())).alias("index", "usual")
        )
        .withColumn(MONTH, F.col("index") + 1)
        .join(period_totals, [ORIGIN, MONTH], "left")
        .fillna(0, list(periods))
        .selectExpr(
            "*",
            f"(flights * {airport_pattern} + {_SEASONAL_PRIOR_FLIGHTS} * usual) / (flights + {_SEASONAL_PRIOR_FLIGHTS}) AS pattern",
            "greatest(passengers / flights, 0) AS planeload",
        )
    )
