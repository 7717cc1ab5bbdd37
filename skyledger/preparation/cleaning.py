"""Clean raw stages by keeping commercial flights and filling missing measures with zero.

Nothing is trimmed, range-checked or deduplicated, and each row is processed independently. Cleaning
therefore needs no shuffle, works on streaming DataFrames and is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.ratios import percent
from skyledger.operators.totals import ALL_TOTALS, grand_total, totals_by
from skyledger.schema import CARGO, PASSENGERS, STAGE_CODE, TOTAL_FLIGHTS
from skyledger.sources import tables
from skyledger.workspace import checkpoint

# The stage codes of regular (0) and extra (2) flights.
COMMERCIAL_CODES = ("0", "2")


def is_commercial(codes: Sequence[str] = COMMERCIAL_CODES) -> Column:
    """Return whether the stage code, cast to string, exactly matches one of ``codes``; null for a null code."""
    return F.col(STAGE_CODE).cast("string").isin(*codes)


def filter_commercial(
    stages: DataFrame, codes: Sequence[str] = COMMERCIAL_CODES
) -> DataFrame:
    """Keep regular and extra stages. ``02``, ``0.0``, padded and null codes do not match."""
    return stages.filter(is_commercial(codes))


def fill_measures(
    stages: DataFrame, measures: Sequence[str] = (PASSENGERS, CARGO)
) -> DataFrame:
    """Replace null and NaN measures with 0. Measure columns missing from the input are skipped."""
    fill_values = {column: 0 for column in stages.columns if column in measures}
    return stages.fillna(fill_values) if fill_values else stages


def clean(stages: DataFrame, codes: Sequence[str] = COMMERCIAL_CODES) -> DataFrame:
    """Keep commercial stages and fill missing measures, leaving all other columns unchanged."""
    return fill_measures(filter_commercial(stages, codes))


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the stages in a data folder."""
    return clean(tables.stages(spark, data_dir))


def load_commercial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the commercial stages in a data folder, for analyses that must distinguish missing measures from zero."""
    return filter_commercial(tables.stages(spark, data_dir))


def count_cleaning_rows(stages: DataFrame) -> DataFrame:
    """Return a one-row summary of the raw ``stages`` that cleaning reads, keeps, drops and fills, in a single scan."""
    is_kept = is_commercial()
    return stages.agg(
        F.count("*").alias("rows_read"),
        F.count_if(is_kept).alias("rows_kept"),
        (F.count("*") - F.count_if(is_kept)).alias("rows_dropped"),
        F.count_if(is_kept & F.isnull(PASSENGERS)).alias("passengers_filled"),
        F.count_if(is_kept & (F.isnull(CARGO) | F.isnan(CARGO))).alias("cargo_filled"),
    )


def traffic_by_code(stages: DataFrame) -> DataFrame:
    """Aggregate raw ``stages`` by stage code and flag the codes that cleaning keeps."""
    totals_df = checkpoint(totals_by(fill_measures(stages), [STAGE_CODE])).rows
    return totals_df.select(
        STAGE_CODE,
        F.coalesce(is_commercial(), F.lit(False)).alias("kept"),
        *ALL_TOTALS,
        percent(F.col(TOTAL_FLIGHTS), grand_total(totals_df, TOTAL_FLIGHTS)).alias(
            "voos_pct"
        ),
    )
