"""Deduplicate stages that were filed more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schema import FILED_AT, STAGE_ID


def get_latest_filings(stages: DataFrame) -> DataFrame:
    """Return the most recently filed row for each stage ID, with a ``filings`` count.

    Null timestamps are treated as earliest, and the remaining columns break ties, so the result is
    deterministic. A max aggregate is used instead of a window because partial aggregation reduces hot
    keys before the shuffle.
    """
    value_columns = [
        name for name in stages.columns if name not in (STAGE_ID, FILED_AT)
    ]
    return (
        stages.filter(F.isnotnull(STAGE_ID))
        .groupBy(STAGE_ID)
        .agg(
            F.max(F.struct(FILED_AT, *value_columns)).alias("latest"),
            F.count("*").alias("filings"),
        )
        .select(STAGE_ID, "latest.*", "filings")
        .select(*stages.columns, "filings")
    )


def get_unnumbered_filings(stages: DataFrame) -> DataFrame:
    """Return the rows with a null stage ID, which :func:`get_latest_filings` excludes."""
    return stages.filter(F.isnull(STAGE_ID))
