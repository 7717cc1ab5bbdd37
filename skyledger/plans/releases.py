"""Write-audit-publish: publish a rebuilt table only after it is written, counted and checked for completeness.

A rebuild can fail, or succeed on a source that is silently missing a year. In both cases readers must keep the
existing table, so the candidate's written files are validated before they replace it.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.schema import YEAR
from skyledger.sources.store import describe_store, find_store, write_store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The row count of the live table after a publish attempt, and any missing years that caused a rejection."""

    rows: int
    missing_years: Sequence[int | None] = ()

    @property
    def published(self) -> bool:
        """Whether the candidate was published."""
        return not self.missing_years


class _MissingYearsError(Exception):
    """Raised to abort the write when validation fails. ``args`` holds the missing years."""


def publish(
    candidate_df: DataFrame, store: str, may_drop: Sequence[int | None] = ()
) -> PublishResult:
    """Replace the table in ``store`` with ``candidate_df``, unless it is missing a year that the table has.

    Null and out-of-range years are checked too; list intentionally removed years in ``may_drop``. A rejected or
    failed write leaves no files behind, and ``read_store`` returns a complete table after any interruption.

    :raises StoreError: if writing fails.
    """
    spark = candidate_df.sparkSession

    def validate_year_coverage(written_df: DataFrame) -> None:
        current_df = find_store(spark, store)
        missing_year_rows = (
            []
            if current_df is None
            else current_df.select(YEAR)
            .subtract(written_df.select(YEAR).distinct())
            .collect()
        )
        missing_years = sorted(
            {year for (year,) in missing_year_rows} - set(may_drop),
            key=lambda year: (year is None, year),
        )
        if missing_years:
            raise _MissingYearsError(*missing_years)

    try:
        write_store(
            candidate_df,
            store,
            max_files=None,
            cluster_by=[YEAR],
            check=validate_year_coverage,
        )
    except _MissingYearsError as error:
        log.warning(
            "Rejected the offer for %s, which lacks the years %s",
            store,
            list(error.args),
        )
        return PublishResult(describe_store(spark, store).rows, list(error.args))
    return PublishResult(describe_store(spark, store).rows)
