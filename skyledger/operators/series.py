"""Time series operators for yearly and monthly totals.

Each window partition holds one key's time series, so its size is bounded by the number of periods,
regardless of how many stages the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import is_in_year_range, month_index
from skyledger.operators.totals import totals_by
from skyledger.schema import YEAR

MONTH_INDEX = "month_index"


def aggregate_monthly(
    stages: DataFrame, keys: Sequence[str], *totals: str
) -> DataFrame:
    """Aggregate totals by ``keys`` and ``month_index``, excluding stages with a null key or no valid month."""
    valid_df = stages.filter(is_in_year_range()).dropna(subset=list(keys))
    return totals_by(valid_df, [*keys, month_index().alias(MONTH_INDEX)], *totals)


def previous_year_value(value: Column, keys: Sequence[str]) -> Column:
    """Return ``value`` for the same ``keys`` in the previous calendar year, or null if that year has no row."""
    window = Window.partitionBy(*keys).orderBy(YEAR)
    return F.when(
        F.lag(YEAR).over(window) + 1 == F.col(YEAR), F.lag(value).over(window)
    )


def fill_missing_months(
    monthly_df: DataFrame, keys: Sequence[str], measure: str, whole_years: bool = False
) -> DataFrame:
    """Add a row with ``measure`` set to 0 for every missing month between each key's first and last month.

    With ``whole_years``, the series is also padded back to January and forward to December.
    """
    window = Window.partitionBy(*keys).orderBy(MONTH_INDEX)
    month = F.col(MONTH_INDEX)
    start, end = (
        (month - month % 12, month - month % 12 + 11) if whole_years else (month, month)
    )
    ranges_df = monthly_df.select(
        *keys,
        measure,
        month.alias("filed"),
        F.when(F.lag(month).over(window).isNull(), start)
        .otherwise(month)
        .alias("start"),
        F.coalesce(F.lead(month).over(window) - 1, end).alias("end"),
    )
    return ranges_df.withColumn(
        MONTH_INDEX, F.explode(F.sequence("start", "end"))
    ).select(
        *keys,
        month,
        F.when(month == F.col("filed"), F.col(measure)).otherwise(0).alias(measure),
    )


def find_consecutive_runs(
    monthly_df: DataFrame, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Return each key's runs of consecutive months, with their ``start`` and ``end`` index and summed ``measures``."""
    window = Window.partitionBy(*keys).orderBy(MONTH_INDEX)
    run_id = F.col(MONTH_INDEX) - F.row_number().over(window)
    return (
        monthly_df.withColumn("months_missed", run_id)
        .groupBy(*keys, "months_missed")
        .agg(
            F.min(MONTH_INDEX).alias("start"),
            F.max(MONTH_INDEX).alias("end"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .drop("months_missed")
    )


def find_gaps(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``start`` and ``end`` index of each range of missing months within a key's series."""
    next_month = F.lead(MONTH_INDEX).over(
        Window.partitionBy(*keys).orderBy(MONTH_INDEX)
    )
    candidate_gaps_df = monthly_df.select(
        *keys, (F.col(MONTH_INDEX) + 1).alias("start"), (next_month - 1).alias("end")
    )
    return candidate_gaps_df.filter(F.col("start") <= F.col("end"))
