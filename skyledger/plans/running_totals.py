"""Incrementally maintained totals that apply each batch exactly once, without rereading earlier batches."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.totals import ALL_TOTALS, totals_by
from skyledger.schema import AIRLINE, MONTH, TOTAL_FLIGHTS, YEAR
from skyledger.sources.versioned import VersionedTable
from skyledger.workspace import checkpoint

log = logging.getLogger(__name__)


class RunningTotals:
    """Totals by ``keys`` in a :class:`VersionedTable`, optionally partitioned by a ``slice_by`` expression on the keys.

    The updated totals and the batch identifier are committed atomically, so rerunning an interrupted job
    neither loses nor double-counts a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        totals: Sequence[str] = ALL_TOTALS,
        slice_by: Column | None = None,
    ):
        self.keys = keys
        self.totals = totals
        self.table = VersionedTable(spark, path, slice_by)
        self._sliced = slice_by is not None

    def add(self, df: DataFrame, batch_name: str, batch_number: int = 0) -> bool:
        """Add a batch of clean stages or pre-aggregated totals. Return ``False`` if it was already applied.

        Negative totals retract stages, and keys whose flight count drops to zero are removed.
        """
        if self.table.has_applied(batch_name, batch_number):
            log.info(
                "Skipping delivery %s (%d), which is already applied",
                batch_name,
                batch_number,
            )
            return False
        totals_df = totals_by(df, self.keys, *self.totals)
        affected_slices = None
        if self._sliced:
            batch_totals = checkpoint(
                totals_df, slices=F.collect_set(self.table.slice_by)
            )
            totals_df = batch_totals.rows
            affected_slices = batch_totals.metrics["slices"]
        if self.table.exists():
            totals_df = totals_by(
                totals_df.unionByName(self.table.read(affected_slices)),
                self.keys,
                *self.totals
            )
        self.table.commit(
            totals_df.filter(F.col(TOTAL_FLIGHTS) != 0),
            affected_slices,
            batch_name,
            batch_number,
        )
        return True

    def read(self) -> DataFrame:
        """Return the totals across all applied batches."""
        return self.table.read_latest()


def monthly_airline_totals(spark: SparkSession, path: str) -> RunningTotals:
    """Return running flight, passenger and cargo totals by airline and reporting month.

    Late-arriving filings count toward their reporting month.
    """
    return RunningTotals(spark, path, [AIRLINE, YEAR, MONTH])
