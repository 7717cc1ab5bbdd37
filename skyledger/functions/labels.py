"""String expressions for airline and airport codes."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import DESTINATION, ORIGIN

ROUTE_ARROW = " → "


def route_label() -> Column:
    """Concatenate origin and destination with an arrow; null if either is null."""
    return F.concat(ORIGIN, F.lit(ROUTE_ARROW), DESTINATION)


def normalise_code(code: Column) -> Column:
    """Trim a code and uppercase its ASCII letters. Other letters are unchanged, as valid codes are ASCII-only."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)
