"""Order-dependent operations on groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    period: Column,
    next_cols: Sequence[str],
) -> DataFrame:
    """Return each row that has a successor within its ``key``, with the successor's ``next_cols`` as a ``next`` struct.

    ``period`` must be non-decreasing in ``order_by``, such as the week of a timestamp. Rows are linked within
    their period, and only the first and last row of each period enter the window over the whole key.
    """
    next_row = F.lead(F.struct(*next_cols))
    # Sorting by a numeric hash is much faster than sorting by keys that mostly share a prefix.
    period_window = Window.partitionBy(
        F.xxhash64(key, "period"), key, "period"
    ).orderBy(*order_by)
    key_window = Window.partitionBy(F.xxhash64(key), key).orderBy(*order_by)
    linked = df.withColumn("period", period).select(
        *df.columns,
        next_row.over(period_window).alias("next"),
        (F.row_number().over(period_window) == 1).alias("opens"),
    )
    is_last_in_period = F.isnull("next")
    cross_period = (
        linked.filter(F.col("opens") | is_last_in_period)
        .withColumn("beyond", next_row.over(key_window))
        .filter(is_last_in_period & F.isnotnull("beyond"))
        .select(*df.columns, F.col("beyond").alias("next"))
    )
    return linked.filter(~is_last_in_period).drop("opens").unionByName(cross_period)


def describe(
    df: DataFrame, keys: Sequence[str], value_col: str, also_sum: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count``, ``mean`` and exact ``median`` of a non-null column per group, plus sums of ``also_sum``.

    The median is computed from the group's histogram, so its task processes each distinct value only once.
    """
    sums = [F.sum(name).alias(name) for name in also_sum]
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("times"), *sums)
    group_window = Window.partitionBy(*keys)
    # Twice the cumulative count minus the total count: 0 when exactly half of the rows are above the value.
    balance = 2 * F.sum("times").over(group_window.orderBy(value_col)) - F.sum(
        "times"
    ).over(group_window)
    value = F.col(value_col).cast("double")
    lower_median = F.min(F.when(F.col("balance") >= 0, value))
    upper_median = F.min(F.when(F.col("balance") > 0, value))
    return (
        histogram.withColumn("balance", balance)
        .groupBy(*keys)
        .agg(
            F.sum("times").alias("count"),
            (F.sum(value * F.col("times")) / F.sum("times")).alias("mean"),
            ((lower_median + upper_median) / 2).alias("median"),
            *sums,
        )
    )
