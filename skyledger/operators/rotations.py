"""Aircraft rotations: the sequence of stages that each aircraft flew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordered import with_next
from skyledger.schema import AIRCRAFT, ARRIVED_AT, DEPARTED_AT, ROUTE

_LEG_ORDER = (DEPARTED_AT, ARRIVED_AT, *ROUTE)


def filter_valid_times(stages: DataFrame, required_col: str) -> DataFrame:
    """Keep stages that arrive after they depart and have a non-null origin, destination and ``required_col``."""
    return stages.filter(F.col(ARRIVED_AT) > F.col(DEPARTED_AT)).dropna(
        subset=[required_col, *ROUTE]
    )


def get_distinct_legs(stages: DataFrame) -> DataFrame:
    """Return the deduplicated valid legs that have a non-null aircraft."""
    return filter_valid_times(stages, AIRCRAFT).select(AIRCRAFT, *_LEG_ORDER).distinct()


def build_rotations(stages: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Return :func:`get_distinct_legs` without each aircraft's last leg, adding the ``next`` leg's ``wanted`` columns.

    Legs are partitioned by week to avoid skew from placeholder registrations shared by many flights.
    """
    return with_next(
        get_distinct_legs(stages),
        AIRCRAFT,
        _LEG_ORDER,
        F.trunc(F.to_date(DEPARTED_AT), "week"),
        wanted,
    )
