"""Impute missing passenger counts instead of treating them as zero."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.ratios import clamp
from skyledger.models.effects import GroupEffects
from skyledger.schema import AIRLINE, MONTH, PASSENGERS, ROUTE, SEATS, STAGE_ID, YEAR
from skyledger.workspace import checkpoint, materialize_with_metrics

HELD_OUT = "held_out"
PREDICTED = "predicted_passengers"

_GROUPINGS = ((AIRLINE,), (YEAR,), (MONTH,), ROUTE)
_AIRLINE_MEAN = "airline_mean"


@dataclass(frozen=True)
class ImputationResult:
    """Estimates, with the model and baseline mean absolute errors on the holdout set (``None`` if it is empty)."""

    estimates: DataFrame
    model_error: float | None
    airline_mean_error: float | None


def impute_passengers(stages: DataFrame, hold_out_every: int = 10) -> ImputationResult:
    """Predict passengers for stages with a null count, and for a holdout set used to measure the error.

    Expects stages whose null measures have not been filled. Stages whose ID is a multiple of ``hold_out_every``
    are held out, so all filings of a stage fall in the same split. The estimate is seats times the expected
    load factor for the airline, year, month and route, or the expected passenger count if seats are unknown.
    """
    passengers = F.col(PASSENGERS)
    seats = F.col(SEATS)
    held_out = F.col(HELD_OUT)
    is_sampled = F.isnotnull(STAGE_ID) & (F.col(STAGE_ID) % hold_out_every == 0)
    stages = stages.withColumn(HELD_OUT, passengers.isNotNull() & is_sampled)

    targets = {
        "load": F.when(seats > 0, clamp(passengers / seats, 0, 1)),
        "passengers": passengers,
    }
    model = GroupEffects(
        stages.filter(passengers.isNotNull() & ~held_out), targets, _GROUPINGS
    )
    mean_passengers = F.expr("sum(passengers_sum) / sum(passengers_rows)")
    airline_means = checkpoint(
        model.cells.groupBy(AIRLINE).agg(mean_passengers.alias(_AIRLINE_MEAN))
    )

    seat_based_estimate = F.when(
        seats >= 0, seats * clamp(F.col("expected_load"), 0, 1)
    )
    estimate = F.coalesce(
        seat_based_estimate, F.greatest("expected_passengers", F.lit(0.0))
    )
    baseline = F.coalesce(_AIRLINE_MEAN, F.lit(model.means["passengers"]))
    estimates = materialize_with_metrics(
        model.predict(stages.filter(passengers.isNull() | held_out))
        .join(airline_means.as_lookup(), AIRLINE, "left")
        .select(
            STAGE_ID,
            AIRLINE,
            PASSENGERS,
            HELD_OUT,
            estimate.alias(PREDICTED),
            baseline.alias(_AIRLINE_MEAN),
        ),
        **{
            name: F.avg(F.abs(F.col(name) - passengers))
            for name in (PREDICTED, _AIRLINE_MEAN)
        },
    )
    errors = estimates.metrics
    return ImputationResult(
        estimates.rows.drop(_AIRLINE_MEAN), errors[PREDICTED], errors[_AIRLINE_MEAN]
    )
