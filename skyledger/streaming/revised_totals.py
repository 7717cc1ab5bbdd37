"""Yearly airline totals, updated incrementally from a stream of revisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.totals import totals_by
from skyledger.plans import revisions
from skyledger.plans.running_totals import RunningTotals
from skyledger.preparation.cleaning import is_commercial
from skyledger.schema import (
    AIRLINE,
    OPERATION,
    PASSENGERS,
    STAGE_ID,
    TOTAL_FLIGHTS,
    TOTAL_PASSENGERS,
    YEAR,
)
from skyledger.sources import files
from skyledger.sources.store import find_store, read_store, write_store
from skyledger.streaming import job
from skyledger.workspace import checkpoint

_FIRST_PUBLICATION = "first publication"
_GROUP_COLUMNS = [AIRLINE, YEAR]
_TOTAL_COLUMNS = [TOTAL_FLIGHTS, TOTAL_PASSENGERS]


class RevisedTotals:
    """Maintains flight and passenger totals per airline and year for raw ``stages``, with revisions applied.

    On the first start, the stages are loaded once into a narrow table of per-stage contributions. The streaming
    state holds the latest revision of each revised stage. Each micro-batch stores the latest revisions of its
    stages, adds them to the totals, and retracts those stages' previous contributions. These are found by joining
    against the narrow table and earlier batches, so a stage that is never revised is never held in memory.
    """

    def __init__(self, stages: DataFrame, job_dir: str):
        self.spark = stages.sparkSession
        self.stages = stages
        self.folder = job_dir
        self.totals = RunningTotals(
            self.spark, f"{job_dir}/totals", _GROUP_COLUMNS, _TOTAL_COLUMNS
        )
        self._originals = f"{job_dir}/originals"
        self._winners = f"{job_dir}/winners"

    def start(
        self, revision_stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Run the initial load, unless an earlier run has done so, then start the streaming query over revisions."""
        self._count_originals()
        is_counted = (
            is_commercial() & (F.col(OPERATION) != revisions.DELETE)
        ).eqNullSafe(True)
        latest_revisions = revisions.get_latest_revisions(
            revision_stream.filter(revisions.is_valid_revision()).select(
                *revisions.PRECEDENCE_COLUMNS, *_entry(is_counted)
            )
        )
        writer = latest_revisions.drop(
            *revisions.PRECEDENCE_COLUMNS
        ).writeStream.outputMode("update")
        return job.start(writer.foreachBatch(self._add), self.folder, every)

    def read(self) -> DataFrame:
        """Return the current totals for every airline and year that still has stages."""
        return self.totals.read()

    def _count_originals(self) -> None:
        build_metadata = {"holds": _FIRST_PUBLICATION}
        originals = find_store(self.spark, self._originals, build_metadata)
        if originals is None:
            contributions = self.stages.filter(is_commercial()).select(
                _entry(F.lit(True))
            )
            originals = write_store(
                contributions,
                self._originals,
                max_files=None,
                built_from=build_metadata,
            )
        self.totals.add(originals, _FIRST_PUBLICATION)

    def _add(self, latest_revisions: DataFrame, batch_id: int) -> None:
        partition_path = job.batch_partition_path(self._winners, batch_id)
        if files.exists(self.spark, partition_path):
            # A replayed batch is already written, but must still be evaluated to update the state store.
            latest_revisions.write.format("noop").mode("overwrite").save()
        job.append_batch_idempotently(latest_revisions, self._winners, batch_id)
        additions = self.spark.read.schema(latest_revisions.schema).parquet(
            files.literal(partition_path)
        )
        retractions = self._superseded(additions, batch_id).withColumns(
            {name: -F.col(name) for name in _TOTAL_COLUMNS}
        )
        self.totals.add(additions.unionByName(retractions), job.STREAM_SOURCE, batch_id)

    def _superseded(self, additions: DataFrame, batch_id: int) -> DataFrame:
        """Return the previous contribution of each stage in the batch: its last stored revision or its original rows."""
        revised_ids = checkpoint(
            additions.select(STAGE_ID), lowest=F.min(STAGE_ID), highest=F.max(STAGE_ID)
        )
        originals = read_store(self.spark, self._originals).withColumn(
            job.BATCH, F.lit(-1)
        )
        stored_revisions = self.spark.read.schema(originals.schema).parquet(
            files.literal(self._winners)
        )
        history = (
            originals.unionByName(stored_revisions.filter(F.col(job.BATCH) < batch_id))
            .filter(
                F.col(STAGE_ID).between(
                    revised_ids.metrics["lowest"], revised_ids.metrics["highest"]
                )
            )
            .join(revised_ids.as_lookup(), STAGE_ID, "left_semi")
        )
        return (
            totals_by(history, [STAGE_ID, job.BATCH, *_GROUP_COLUMNS], *_TOTAL_COLUMNS)
            .withColumn("latest", F.max(job.BATCH).over(Window.partitionBy(STAGE_ID)))
            .filter(F.col(job.BATCH) == F.col("latest"))
            .select(additions.columns)
        )


def _entry(is_counted: Column) -> list[Column | str]:
    """Return columns for a stage's ID, grouping keys and contribution to the totals (zero unless ``is_counted``)."""
    flights = is_counted.cast("long")
    passengers = flights * F.coalesce(PASSENGERS, F.lit(0))
    return [
        STAGE_ID,
        *_GROUP_COLUMNS,
        flights.alias(TOTAL_FLIGHTS),
        passengers.alias(TOTAL_PASSENGERS),
    ]
