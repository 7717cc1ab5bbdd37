"""Resolve airline groups by following takeover chains to their final owner."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.ratios import percent
from skyledger.operators.totals import grand_total, totals_by
from skyledger.schema import AIRLINE, SUCCESSOR, TOTAL_PASSENGERS
from skyledger.workspace import Stored, checkpoint, materialize_with_metrics

GROUP = "airline_group"

_JUMPS_PER_STEP = 4


def resolve_final_owners(airlines: DataFrame) -> DataFrame:
    """Map each acquired airline to the last code in its chain of successors.

    A chain that enters a cycle resolves to the cycle's smallest code. Uses pointer jumping: each airline tracks
    a successor further ``ahead`` and the ``smallest`` code visited. Self-joins multiply the jump length until
    it covers the longest possible chain, so every jump lands on the end of its chain or inside a cycle.
    """
    acquired = airlines.filter(F.isnotnull(SUCCESSOR))
    jumps = materialize_with_metrics(
        acquired.selectExpr(AIRLINE, f"{SUCCESSOR} AS ahead", f"{AIRLINE} AS smallest")
    )
    jump_length = 1
    while jump_length < jumps.count:
        paths = jumps.rows
        for _ in range(_JUMPS_PER_STEP - 1):
            paths = _join_next_jump(paths, jumps).selectExpr(
                AIRLINE,
                "coalesce(further, ahead) AS ahead",
                "least(smallest, smallest_further) AS smallest",
            )
        jumps = materialize_with_metrics(paths)
        jump_length *= _JUMPS_PER_STEP
    return _join_next_jump(jumps.rows, jumps).select(
        AIRLINE, F.coalesce("smallest_further", "ahead").alias(GROUP)
    )


def compute_group_share(stages: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return each non-null airline's passengers, its current group, and that group's share of all passengers."""
    totals = checkpoint(totals_by(stages, [AIRLINE], TOTAL_PASSENGERS)).rows
    return (
        totals.filter(F.isnotnull(AIRLINE))
        .join(resolve_final_owners(airlines), AIRLINE, "left")
        .withColumn(GROUP, F.coalesce(GROUP, AIRLINE))
        .withColumn(
            "group_passengers", F.sum(TOTAL_PASSENGERS).over(Window.partitionBy(GROUP))
        )
        .withColumn(
            "group_share_pct",
            percent(F.col("group_passengers"), grand_total(totals, TOTAL_PASSENGERS)),
        )
    )


def _join_next_jump(paths: DataFrame, jumps: Stored) -> DataFrame:
    """Left-join each path to the jump that starts at its last airline."""
    next_jumps = jumps.rows.selectExpr(
        f"{AIRLINE} AS ahead", "ahead AS further", "smallest AS smallest_further"
    )
    return paths.join(jumps.as_lookup(next_jumps), "ahead", "left")
