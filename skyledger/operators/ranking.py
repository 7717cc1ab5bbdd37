"""Top-k selection and full rankings that avoid a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.totals import grand_total
from skyledger.schema import POSITION
from skyledger.workspace import checkpoint

_RANGE = "range_no"


def descending_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Return a sort order by ``measure`` descending, with ``keys`` ascending (nulls last) as a deterministic tie-breaker."""
    return [F.desc(measure), *(F.asc_nulls_last(key) for key in keys)]


def top_k(totals: DataFrame, k: int, measure: str, keys: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, sorted and numbered from 1.

    Each task keeps only its local top ``k``, so the unpartitioned window sees at most ``k`` rows.
    """
    order_by = descending_order(measure, keys)
    position = F.row_number().over(Window.orderBy(*order_by))
    return totals.orderBy(*order_by).limit(k).select(position.alias(POSITION), "*")


def top_k_with_remainder(
    totals: DataFrame, k: int, measure: str, key: str, label: str
) -> DataFrame:
    """Return :func:`top_k` plus a row at position ``k + 1`` that sums the remaining rows, even if there are none."""
    top_rows = top_k(totals.select(key, measure), k, measure, [key])
    top_total = top_rows.agg(F.coalesce(F.sum(measure), F.lit(0)).alias("shown"))
    remainder = top_total.select(
        F.lit(k + 1).alias(POSITION),
        F.lit(label).alias(key),
        (grand_total(totals, measure) - F.col("shown")).alias(measure),
    )
    return top_rows.unionByName(remainder)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number all rows from 1 in ``order_by`` order, separately for each ``within`` group.

    ``running_sums`` maps new column names to non-null columns that are summed up to and including
    each row.

    A plain window would put a whole group into one task. Instead, the rows are range-partitioned, or kept
    as one range if the input is small. Each range is numbered independently, then offset by the totals of
    the group's preceding ranges. The ranges are checkpointed because their boundaries come from sampling
    and must not change between those two uses.
    """
    running_sums = running_sums or {}
    increments = {
        POSITION: F.lit(1),
        **{name: F.col(column) for name, column in running_sums.items()},
    }
    running_window = (
        Window.partitionBy(_RANGE, *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        name: F.sum(increment).over(running_window)
        for name, increment in increments.items()
    }

    stored = checkpoint(df)
    if stored.is_small:
        numbered = stored.rows.withColumn(_RANGE, F.spark_partition_id()).withColumns(
            local_sums
        )
    else:
        partitioned = stored.rows.repartitionByRange(*within, *order_by)
        ranges = checkpoint(partitioned.withColumn(_RANGE, F.spark_partition_id())).rows
        numbered = _add_range_offsets(
            ranges.withColumns(local_sums), ranges, within, increments
        )
    return numbered.select(POSITION, *df.columns, *running_sums)


def _add_range_offsets(
    numbered: DataFrame,
    ranges: DataFrame,
    within: Sequence[str],
    increments: Mapping[str, Column],
) -> DataFrame:
    join_key = F.struct(_RANGE, *within).alias("piece")
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranges.groupBy(_RANGE, *within)
        .agg(*(F.sum(increment).alias(name) for name, increment in increments.items()))
        .select(
            join_key,
            *(
                F.sum(name).over(preceding_window).alias(f"earlier_{name}")
                for name in increments
            ),
        )
        .dropna(subset=[f"earlier_{POSITION}"])
    )
    # Only a range's first group can start in an earlier range, so there is at most one offset per partition.
    joined = numbered.select("*", join_key).join(F.broadcast(offsets), "piece", "left")
    return joined.withColumns(
        {
            name: F.col(name) + F.coalesce(f"earlier_{name}", F.lit(0))
            for name in increments
        }
    )


def rank_by_measure(
    totals: DataFrame, measure: str, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Number all rows from 1, sorted by :func:`descending_order`."""
    ranked = add_row_numbers(totals, descending_order(measure, keys), within)
    return ranked.withColumn(POSITION, F.col(POSITION).cast("int"))
