"""Streaming job that maintains the airline market share ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.ratios import percent
from skyledger.operators.ranking import rank_by_measure
from skyledger.operators.totals import grand_total, totals_by
from skyledger.preparation.cleaning import clean
from skyledger.schema import (
    AIRLINE,
    MARKET_SHARE,
    POSITION,
    TOTAL_FLIGHTS,
    TOTAL_PASSENGERS,
)
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming import job
from skyledger.workspace import checkpoint


class LiveMarketShare:
    """Ranks all airlines after each micro-batch. State holds one row per airline, and late data is never dropped."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.folder = job_dir
        self.table = VersionedTable(spark, f"{job_dir}/ranking")

    def start(self, stages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw flight stages."""
        airline_totals = totals_by(
            clean(stages), [AIRLINE], TOTAL_FLIGHTS, TOTAL_PASSENGERS
        )
        return job.start(
            airline_totals.writeStream.outputMode("complete").foreachBatch(
                self.apply_batch
            ),
            self.folder,
            every,
        )

    def apply_batch(self, airline_totals: DataFrame, batch_id: int) -> None:
        """Rank the cumulative airline totals and commit the result.

        A replayed batch is not skipped: Spark only persists its state when the batch is evaluated, and
        committing the same ranking again is harmless.
        """
        airline_totals = checkpoint(airline_totals).rows
        share = percent(
            F.col(TOTAL_PASSENGERS), grand_total(airline_totals, TOTAL_PASSENGERS), 2
        )
        self.table.commit(
            rank_by_measure(airline_totals, TOTAL_PASSENGERS, [AIRLINE]).withColumn(
                MARKET_SHARE, share
            )
        )

    def read(self) -> DataFrame:
        """Return the latest ranking, ordered by position."""
        return self.table.read_latest().orderBy(POSITION)
