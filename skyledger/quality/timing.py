"""Checks for late filings and overlapping flights. Both accept raw stages with any stage code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import GRACE_DAYS, is_filed_late, duration_seconds
from skyledger.functions.ratios import percent
from skyledger.operators.ordered import describe
from skyledger.operators.rotations import build_rotations
from skyledger.schema import (
    AIRCRAFT,
    AIRLINE,
    ARRIVED_AT,
    DEPARTED_AT,
    FILED_AT,
    ORIGIN,
    ROUTE,
)


def compute_filing_delays(stages: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Summarize calendar days from departure to filing, and late filings, per airline and departure year.

    This shows how long late-arriving data keeps changing a month's totals, and which airlines to follow up with.
    """
    delays_df = stages.dropna(subset=[DEPARTED_AT, FILED_AT]).select(
        AIRLINE,
        F.year(DEPARTED_AT).alias("departure_year"),
        F.datediff(FILED_AT, DEPARTED_AT).alias("days"),
        is_filed_late(grace_days).cast("int").alias("late_filings"),
    )
    return describe(
        delays_df, [AIRLINE, "departure_year"], "days", also_sum=["late_filings"]
    ).select(
        AIRLINE,
        "departure_year",
        F.col("count").alias("filings"),
        F.col("mean").alias("mean_days"),
        F.col("median").alias("median_days"),
        "late_filings",
        percent(F.col("late_filings"), F.col("count")).alias("late_pct"),
    )


def find_overlapping_stages(stages: DataFrame) -> DataFrame:
    """Return stages whose arrival time is later than the same aircraft's next departure.

    An overlap means one of the two stages has a wrong time or registration. Duplicate filings are not overlaps.
    """
    overlap = F.least(ARRIVED_AT, f"next.{ARRIVED_AT}") - F.col(f"next.{DEPARTED_AT}")
    return (
        build_rotations(stages, wanted=[ORIGIN, DEPARTED_AT, ARRIVED_AT])
        .filter(F.col(f"next.{DEPARTED_AT}") < F.col(ARRIVED_AT))
        .select(
            AIRCRAFT,
            *ROUTE,
            DEPARTED_AT,
            ARRIVED_AT,
            F.col(f"next.{ORIGIN}").alias("next_origin"),
            F.col(f"next.{DEPARTED_AT}").alias("next_departure"),
            (duration_seconds(overlap).cast("double") / 60).alias("overlap_minutes"),
        )
    )
