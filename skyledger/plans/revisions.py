"""Apply a change data capture (CDC) feed of inserts, updates and deletes to the stored raw stages.

The latest revision of each stage takes precedence. The table retains that revision, as a tombstone in the case
of a delete, so merges are idempotent and independent of the order in which feeds arrive.

A feed's stages are spread across the whole table, so copy-on-write would rewrite every file. The table uses
merge-on-read instead: a merge only appends the feed's latest revisions, which readers resolve against the
original rows. Compaction is a separate job.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import OPERATION, REVISED_AT, REVISION_ID, STAGE_ID
from skyledger.sources.store import write_store
from skyledger.sources.versioned import VersionedTable
from skyledger.workspace import checkpoint

log = logging.getLogger(__name__)

INSERT, UPDATE, DELETE = "I", "U", "D"

# The latest timestamp takes precedence, with nulls treated as earliest. The higher revision ID breaks ties.
PRECEDENCE_COLUMNS = (REVISED_AT, REVISION_ID)
REVISION_METADATA_COLUMNS = (*PRECEDENCE_COLUMNS, OPERATION)

_ORIGINALS, _COMPACTED = 0, 1


def is_valid_revision() -> Column:
    """Return whether a revision has a stage ID and a supported operation. The result is never null."""
    return (
        F.isnotnull(STAGE_ID)
        & F.isnotnull(OPERATION)
        & F.col(OPERATION).isin(INSERT, UPDATE, DELETE)
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each stage. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [
        name
        for name in revisions.columns
        if name not in (STAGE_ID, *PRECEDENCE_COLUMNS)
    ]
    latest_revision = F.max(F.struct(*PRECEDENCE_COLUMNS, *value_columns))
    return (
        revisions.groupBy(STAGE_ID)
        .agg(latest_revision.alias("latest"))
        .select(STAGE_ID, "latest.*")
    )


class RevisableStages:
    """A merge-on-read table of raw stages at ``path``. An interrupted merge leaves the previous version intact."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, F.when(F.isnull(OPERATION), _ORIGINALS).otherwise(_COMPACTED)
        )

    def load(self, stages: DataFrame) -> None:
        """Initialize the table from ``stages``, replacing any existing contents."""
        metadata_types = zip(
            REVISION_METADATA_COLUMNS, ("timestamp_ntz", "bigint", "string")
        )
        self.table.commit(
            stages.withColumns(
                {
                    name: F.lit(None).cast(data_type)
                    for name, data_type in metadata_types
                }
            )
        )

    def merge(self, revision_feed: DataFrame, rejected_dir: str) -> None:
        """Apply the valid revisions in ``revision_feed`` and write the invalid ones to ``rejected_dir``.

        A delete removes every row of its stage. An insert or update leaves exactly one row, with the
        revision's values and nulls in any columns missing from the feed. The cost scales with the size
        of the feed, not the table.
        """
        write_store(
            revision_feed.filter(~is_valid_revision()), rejected_dir, max_files=None
        )
        empty_df = self.table.read([])
        incoming_df = empty_df.unionByName(
            get_latest_revisions(revision_feed.filter(is_valid_revision())),
            allowMissingColumns=True,
        )
        self.table.append(incoming_df.to(empty_df.schema))
        log.info(
            "Merged a feed into %s; invalid revisions are in %s",
            self.table.path,
            rejected_dir,
        )

    def compact(self) -> None:
        """Rewrite the table without superseded rows and revisions. Run this after many merges have accumulated."""
        self.table.commit(_resolve_revisions(self.table))

    def read(self) -> DataFrame:
        """Return the current stages with all merged revisions applied."""
        latest_snapshot = VersionedTable(self.table.spark, self.table.path)
        return (
            _resolve_revisions(latest_snapshot)
            .filter(~F.col(OPERATION).eqNullSafe(DELETE))
            .drop(*REVISION_METADATA_COLUMNS)
        )


def _resolve_revisions(table: VersionedTable) -> DataFrame:
    """Return the unrevised rows plus the latest revision of each revised stage.

    The original rows are not shuffled as long as the revised stage IDs are few enough to broadcast.
    """
    originals_df = table.read([_ORIGINALS])
    revisions = table.read(
        [slice_id for slice_id in table.slices() if slice_id != _ORIGINALS]
    )
    revised_ids = checkpoint(revisions.select(STAGE_ID).distinct())
    unrevised_df = originals_df.join(revised_ids.as_lookup(), STAGE_ID, "left_anti")
    return unrevised_df.unionByName(get_latest_revisions(revisions)).select(
        originals_df.columns
    )
