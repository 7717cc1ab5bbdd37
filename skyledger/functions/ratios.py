"""Percentage expressions that return null instead of failing when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column, decimals: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, optionally rounded half up; null if ``total`` is 0.

    Multiplying before dividing keeps a percentage such as 14.5 exact, so that it rounds correctly.
    """
    share = F.try_divide(part * 100.0, total)
    return share if decimals is None else F.round(share, decimals)


def percent_of_positive(part: Column, total: Column) -> Column:
    """Return :func:`percent`, or null unless ``total`` is positive. Negative reported values can make a total negative."""
    return F.when(total > 0, percent(part, total))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
