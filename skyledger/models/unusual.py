"""Anomaly detection for filings whose measures are outliers for their route, aircraft and season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.ratios import clamp
from skyledger.models.effects import GroupEffects
from skyledger.schema import (
    AIRCRAFT,
    AIRLINE,
    ARRIVED_AT,
    CARGO,
    DEPARTED_AT,
    DISTANCE,
    MONTH,
    PASSENGERS,
    ROUTE,
    SEATS,
    STAGE_ID,
    YEAR,
)

# Seat count is a proxy for aircraft type and separates freighters from passenger aircraft.
_GROUPINGS = (("distance_band",), (SEATS,), (YEAR,), (MONTH,), ROUTE)
_OUTPUT_COLUMNS = (
    STAGE_ID,
    AIRLINE,
    AIRCRAFT,
    *ROUTE,
    YEAR,
    MONTH,
    SEATS,
    PASSENGERS,
    CARGO,
    "flight_minutes",
)

# Measures are clamped to these ranges during training so that outliers do not bias the expected values:
# load factor from 0 to 1, cargo from 1 kg to about 270 t, and flight time within an hour or two of nominal.
_PLAUSIBLE_RANGES = {
    "passengers": (0.0, 1.0),
    "cargo": (0.0, 12.5),
    "flight_time": (-6.0, 6.0),
}
_IMPOSSIBLE_SENTINEL = 50.0

_TAXI_MINUTES = 35
_KM_PER_MINUTE = 14
_DELAY_MINUTES = 120

# The factor that converts a median absolute deviation to a normal standard deviation, and a floor on the result.
_MAD_SCALE_FACTOR = 1.4826
_MIN_DEVIATION = 0.01


def score_stages(stages: DataFrame, threshold: float = 5) -> DataFrame:
    """Return every stage with an anomaly ``score``, its ``reason``, and whether it is ``flagged`` for inspection.

    Expects stages whose null measures have not been filled. Load factor, cargo and distance-adjusted flight
    time each get a robust z-score against their expected value; the anomaly score is the largest of the three
    in absolute value. Null measures and zero cargo are not scored.
    """
    stages = _add_transformed_measures(stages)
    targets = {
        name: clamp(F.col(name), *bounds) for name, bounds in _PLAUSIBLE_RANGES.items()
    }
    predictions = GroupEffects(stages, targets, _GROUPINGS).predict(stages)

    residuals = {
        name: F.col(name) - F.col(f"expected_{name}") for name in _PLAUSIBLE_RANGES
    }
    mads = predictions.agg(
        *(
            F.percentile_approx(F.abs(residual), 0.5, 1_000)
            for residual in residuals.values()
        )
    ).first()
    z_scores = {
        f"{name}_z": residual / max(_MAD_SCALE_FACTOR * (mad or 0), _MIN_DEVIATION)
        for (name, residual), mad in zip(residuals.items(), mads)
    }
    score = F.col("score")
    reason = F.coalesce(
        *(F.when(F.abs(f"{name}_z") == score, name) for name in _PLAUSIBLE_RANGES)
    )
    return (
        predictions.withColumns(z_scores)
        .select(
            *_OUTPUT_COLUMNS,
            *z_scores,
            F.greatest(*map(F.abs, z_scores), F.lit(0.0)).alias("score"),
        )
        .withColumns({"reason": reason, "flagged": score > threshold})
    )


def _add_transformed_measures(stages: DataFrame) -> DataFrame:
    """Transform each measure so that group effects are additive. Impossible values map to an extreme sentinel."""
    passengers, seats, cargo, distance = (
        F.col(name) for name in (PASSENGERS, SEATS, CARGO, DISTANCE)
    )
    minutes = F.col("flight_minutes")
    nominal_minutes = F.when(distance >= 0, _TAXI_MINUTES + distance / _KM_PER_MINUTE)
    measures = {
        "passengers": F.when(passengers < 0, -_IMPOSSIBLE_SENTINEL)
        .when(seats > 0, passengers / seats)
        .when((seats == 0) & (passengers > 0), _IMPOSSIBLE_SENTINEL),
        "cargo": F.when(cargo < 0, -_IMPOSSIBLE_SENTINEL).when(
            ~F.isnan(cargo) & (cargo > 0), F.log(cargo)
        ),
        # Delays grow sublinearly with flight duration.
        "flight_time": F.when(minutes <= 0, -_IMPOSSIBLE_SENTINEL).otherwise(
            (minutes - nominal_minutes) / F.sqrt(nominal_minutes + _DELAY_MINUTES)
        ),
        "distance_band": F.floor(F.log2(distance) * 2),
    }
    elapsed_minutes = (F.col(ARRIVED_AT) - F.col(DEPARTED_AT)).cast("bigint") / 60
    return stages.withColumn("flight_minutes", elapsed_minutes).withColumns(measures)
