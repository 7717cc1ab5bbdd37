"""Daily departure totals per airport, with late filings routed to a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.calendar import GRACE_DAYS, is_filed_late
from skyledger.plans.running_totals import RunningTotals
from skyledger.preparation.cleaning import clean
from skyledger.schema import DEPARTED_AT, ORIGIN, TOTAL_FLIGHTS, TOTAL_PASSENGERS
from skyledger.sources import files
from skyledger.streaming import job

DEPARTURE_DATE = "departure_date"


class DailyDepartures:
    """Aggregates stages by origin and departure date, excluding those filed more than ``grace_days`` after departure.

    Lateness is derived from the row itself. A watermark would make it depend on arrival order and would
    delay output for the most recent days. Any date can therefore still change, so the totals are kept in a
    table instead of unbounded streaming state, and each batch rewrites only the affected year partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = GRACE_DAYS):
        self.spark = spark
        self.folder = folder
        self.grace_days = grace_days
        self.late_table = f"{folder}/late"
        key_cols = [ORIGIN, DEPARTURE_DATE]
        total_cols = [TOTAL_FLIGHTS, TOTAL_PASSENGERS]
        self.totals = RunningTotals(
            spark,
            f"{folder}/daily",
            key_cols,
            total_cols,
            slice_by=F.year(DEPARTURE_DATE),
        )

    def start(self, stages_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw stages."""
        departures_df = clean(stages_df).dropna(subset=[ORIGIN, DEPARTED_AT])
        return job.start(
            departures_df.writeStream.foreachBatch(self.apply_batch), self.folder, every
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the late stages of a cleaned micro-batch to the late table and add the rest to the totals."""
        is_late = is_filed_late(self.grace_days)
        job.append_batch_idempotently(
            batch_df.filter(is_late), self.late_table, batch_id
        )
        on_time_df = batch_df.filter(~is_late).withColumn(
            DEPARTURE_DATE, F.col(DEPARTED_AT).cast("date")
        )
        self.totals.add(on_time_df, job.STREAM_SOURCE, batch_id)

    def read(self) -> DataFrame:
        """Return the current flight and passenger totals per origin and date."""
        return self.totals.read()

    def read_late(self) -> DataFrame:
        """Return the stages excluded from the totals because they were filed late."""
        return self.spark.read.parquet(files.literal(self.late_table)).drop(job.BATCH)
