"""Column profiling and the impact of exact duplicate rows on totals."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.names import quoted
from skyledger.schema import AIRLINE, PASSENGERS, TOTAL_FLIGHTS, TOTAL_PASSENGERS, YEAR

# Whole-stage codegen fuses a scan with its aggregate only up to 100 fields.
_COLUMNS_PER_SCAN = 64


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and maximum string length.

    Columns of the same data type are scanned together, so values are compared without casting and are partially
    aggregated before the shuffle. Each column is read once; materialize ``df`` first if it is expensive to compute.
    """
    positions_by_type: dict[str, list[int]] = {}
    for position, (_, data_type) in enumerate(df.dtypes):
        positions_by_type.setdefault(data_type, []).append(position)
    scans = (
        _get_distinct_values(
            df, positions[start : start + _COLUMNS_PER_SCAN], data_type == "string"
        )
        for data_type, positions in positions_by_type.items()
        for start in range(0, len(positions), _COLUMNS_PER_SCAN)
    )
    value_counts_df = reduce(DataFrame.union, scans)
    zero_counts_df = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"),
        F.lit(0).alias("times"),
        F.lit(True).alias("is_null"),
    )
    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy(F.lit(df.columns)[F.col("position")].alias("column_name"))
        .agg(
            F.sum("times").alias("total_rows"),
            F.sum(F.when(F.col("is_null"), F.col("times"))).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
    )


def _get_distinct_values(
    df: DataFrame, positions: Sequence[int], is_string: bool
) -> DataFrame:
    """Return one row per distinct value, including null, of each column at ``positions``. They must share a type."""
    columns = ", ".join(quoted(df.columns[position]) for position in positions)
    return (
        df.selectExpr(f"posexplode(array({columns})) AS (place, value)")
        .groupBy("place", "value")
        .agg(F.count("*").alias("times"))
        .selectExpr(
            f"array({', '.join(map(str, positions))})[place] AS position",
            "times",
            "value IS NULL AS is_null",
            f"{'length(value)' if is_string else 'int(NULL)'} AS length",
        )
    )


def get_column_types(df: DataFrame, type_col: str = "data_type") -> DataFrame:
    """Return each ``column_name`` with its type in ``type_col``. ``timestamp_ntz`` is reported as ``timestamp``."""
    types = [data_type.removesuffix("_ntz") for _, data_type in df.dtypes]
    return df.sparkSession.createDataFrame(
        pa.table({"column_name": df.columns, type_col: types})
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, non-null count (``filled``) and count of distinct typed values."""
    count_exprs = (
        "total_rows - null_count AS filled",
        "distinct_count AS distinct_values",
    )
    return get_column_types(df).join(
        profile_columns(df).selectExpr("column_name", *count_exprs), "column_name"
    )


def measure_duplicate_impact(stages: DataFrame) -> DataFrame:
    """Return total traffic and the excess from exact duplicates, for each airline and year that has duplicates.

    Pass stages before null measures are filled, because rows that differ only by null versus 0 are not duplicates.
    """
    copies = F.col("copies")

    def sum_passengers(weight: Column) -> Column:
        return F.sum(weight * F.coalesce(PASSENGERS, F.lit(0)))

    return (
        stages.groupBy(*map(quoted, stages.columns))
        .agg(F.count("*").alias("copies"))
        .groupBy(AIRLINE, YEAR)
        .agg(
            F.sum(copies).alias(TOTAL_FLIGHTS),
            sum_passengers(copies).alias(TOTAL_PASSENGERS),
            F.sum(copies - 1).alias("surplus_rows"),
            sum_passengers(copies - 1).alias("surplus_passengers"),
        )
        .filter(F.col("surplus_rows") > 0)
    )
