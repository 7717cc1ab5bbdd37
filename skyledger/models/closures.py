"""Predict the probability that an airline drops a route in the following year."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import is_in_year_range
from skyledger.models import linear
from skyledger.operators.ranking import add_row_numbers
from skyledger.schema import AIRLINE, FIRST_YEAR, LAST_YEAR, MONTH, ROUTE, YEAR
from skyledger.workspace import checkpoint

CLOSED = "closed"
RISK = "risk"

_SERVICE_KEYS = (AIRLINE, *ROUTE)
_HISTORY_YEARS = 4


@dataclass(frozen=True)
class ClosureRisk:
    """Scored routes, with the ROC AUC of the model and of a baseline that ranks by fewest flights."""

    routes: DataFrame
    model_auc: float | None
    flight_count_auc: float | None


def predict_closure_risk(stages: DataFrame, year: int = LAST_YEAR - 1) -> ClosureRisk:
    """Score each airline's routes in ``year`` and label those it did not fly in the following year.

    A logistic regression is trained on all earlier years, using route frequency, regularity and history
    along with airline-level features. No data after ``year`` leaks into the risk score.
    """
    services = checkpoint(_aggregate_yearly_services(stages, year)).rows
    features = _build_features()
    model = linear.fit(
        services.filter(F.col(YEAR) < year), features, F.col(CLOSED), "binomial"
    )
    # If the training data lacks either class, fall back to treating fewer flights as higher risk.
    log_odds = (
        model.intercept + model.terms(features) if model else -features["flights"]
    )
    flights_col = f"flights_{year}"
    routes = services.filter(F.col(YEAR) == year).select(
        *_SERVICE_KEYS,
        F.col("flights").alias(flights_col),
        CLOSED,
        (1 / (1 + F.exp(-log_odds))).alias(RISK),
    )
    return ClosureRisk(
        routes, *compute_roc_auc(routes, CLOSED, [F.col(RISK), -F.col(flights_col)])
    )


def compute_roc_auc(
    df: DataFrame, label_col: str, scores: Sequence[Column]
) -> list[float | None]:
    """Return each score's ROC AUC: the probability that a positive outranks a negative, with ties counting half."""
    all_scores = F.array(*(score.cast("double") for score in scores))
    label_counts = (
        df.select(label_col, F.posexplode(all_scores).alias("which", "score"))
        .groupBy("which", "score")
        .agg(
            F.count_if(label_col).alias("true_rows"),
            F.count_if(~F.col(label_col)).alias("false_rows"),
        )
    )
    ranked = add_row_numbers(
        label_counts,
        [F.col("score")],
        within=["which"],
        running_sums={"false_so_far": "false_rows"},
    )
    concordant_pairs = "sum(true_rows * (false_so_far - false_rows / 2))"
    total_pairs = "double(sum(true_rows)) * sum(false_rows)"
    auc_by_index = dict(
        ranked.groupBy("which")
        .agg(F.expr(f"try_divide({concordant_pairs}, {total_pairs})"))
        .collect()
    )
    return [auc_by_index.get(index) for index in range(len(scores))]


def _aggregate_yearly_services(stages: DataFrame, last_year: int) -> DataFrame:
    """Aggregate stages by airline, route and year, adding lagged flights, airline totals and the closure label."""
    months_flown = F.expr(f"bit_count(bit_or(shiftleft(1, {MONTH})))")
    yearly = checkpoint(
        stages.filter(is_in_year_range(FIRST_YEAR, last_year + 1))
        .dropna(subset=list(_SERVICE_KEYS))
        .groupBy(*_SERVICE_KEYS, YEAR)
        .agg(
            F.count("*").alias("flights"),
            F.max(MONTH).alias("last_month"),
            months_flown.alias("months"),
        )
    )

    def sum_prior_flights(keys: Sequence[str], flights_col: str, years: int) -> Column:
        lookback_window = (
            Window.partitionBy(*keys).orderBy(YEAR).rangeBetween(-years, -1)
        )
        return F.coalesce(F.sum(flights_col).over(lookback_window), F.lit(0))

    airline_totals = checkpoint(
        yearly.rows.groupBy(AIRLINE, YEAR)
        .agg(
            F.sum("flights").alias("airline_flights"),
            F.max("last_month").alias("airline_last_month"),
        )
        .withColumn(
            "airline_flights_before", sum_prior_flights([AIRLINE], "airline_flights", 1)
        )
    )
    next_year_flown = F.lead(YEAR).over(
        Window.partitionBy(*_SERVICE_KEYS).orderBy(YEAR)
    )
    return yearly.rows.select(
        "*",
        sum_prior_flights(_SERVICE_KEYS, "flights", 1).alias("flights_before"),
        sum_prior_flights(_SERVICE_KEYS, "flights", _HISTORY_YEARS).alias(
            "flights_lately"
        ),
        (~next_year_flown.eqNullSafe(F.col(YEAR) + 1)).alias(CLOSED),
    ).join(airline_totals.as_lookup(), [AIRLINE, YEAR])


def _build_features() -> dict[str, Column]:
    idle_months = 12 - F.col("last_month")
    return {
        "flights": F.log("flights"),
        "months": F.log("months"),
        "idle_months": idle_months / 12,
        # Inactivity is a stronger signal on a route that used to be flown frequently.
        "flights_missed": F.log1p(idle_months * F.col("flights") / F.col("last_month")),
        "flights_before": F.log1p("flights_before"),
        "flights_lately": F.log1p("flights_lately"),
        "airline_flights": F.log("airline_flights"),
        "airline_growth": F.log("airline_flights") - F.log1p("airline_flights_before"),
        "airline_idle_months": (12 - F.col("airline_last_month")) / 12,
    }
