"""Column expressions for reporting months and timestamps."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import DEPARTED_AT, FILED_AT, FIRST_YEAR, LAST_YEAR, MONTH, YEAR

# The Portuguese month abbreviations shown in reports.
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)

GRACE_DAYS = 30

MINUTE_MICROS = 60_000_000
DAY_MICROS = 24 * 60 * MINUTE_MICROS


def month_name(month: Column) -> Column:
    """Map months 1 to 12 to their abbreviations, and cast any other value to a string."""
    name = F.element_at(F.lit(list(MONTH_NAMES)), month.cast("int"))
    return F.when(month.between(1, 12), name).otherwise(month.cast("string"))


def is_in_year_range(
    first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> Column:
    """Return true for rows with a valid reporting month and a year within the inclusive range."""
    return F.col(YEAR).between(first_year, last_year) & F.col(MONTH).between(1, 12)


def month_index() -> Column:
    """Return the reporting month as a sequential index that is continuous across years."""
    return F.col(YEAR) * 12 + F.col(MONTH) - 1


def year_from_index(index: Column) -> Column:
    """Extract the year from a :func:`month_index`."""
    return F.floor(index / 12).cast("int")


def month_from_index(index: Column) -> Column:
    """Extract the calendar month from a :func:`month_index`."""
    return index % 12 + 1


def month_span(start: Column, end: Column) -> list[Column]:
    """Return ``first_month`` and ``last_month`` as ``year * 100 + month``, and the inclusive count ``months``."""
    return [
        (year_from_index(start) * 100 + month_from_index(start)).alias("first_month"),
        (year_from_index(end) * 100 + month_from_index(end)).alias("last_month"),
        (end - start + 1).alias("months"),
    ]


def is_filed_late(grace_days: int = GRACE_DAYS) -> Column:
    """Return true if a stage was filed more than ``grace_days`` after departure; false if either timestamp is null."""
    return F.coalesce(
        F.col(FILED_AT) - F.col(DEPARTED_AT) > timedelta(days=grace_days), F.lit(False)
    )


def duration_seconds(duration: Column) -> Column:
    """Convert the interval between two timestamps to seconds, as an exact decimal."""
    return duration.cast("decimal(18, 6)")


def ntz_epoch_micros(timestamp_col: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to microseconds since the Unix epoch.

    Spark's built-in epoch functions use the session time zone, whose daylight-saving transitions
    would distort the interval between two filings.
    """
    seconds = duration_seconds(
        F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return (seconds * 1_000_000).cast("bigint")
