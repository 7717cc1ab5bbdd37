"""Incrementally sync a stored clean table with a folder whose CSV files are added, changed and removed.

The store tracks the size, modification time and digest of every ingested file, and each row records its source
path. Files with an unchanged size and modification time are not opened. The rest are hashed, and parsed only if
their content is new. Rows from changed and removed files are deleted by rewriting only the data files that
contain them. Data and file state are committed together, so rerunning an interrupted job neither loses nor
duplicates rows.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.etl import SOURCES, check_source_outside_store
from skyledger.preparation.cleaning import COMMERCIAL_CODES, clean
from skyledger.schema import FILE_PATH, STAGE_TYPES
from skyledger.sources import files, listing, swap, tables
from skyledger.sources.csv_files import CsvFiles, NoCsvFilesError
from skyledger.sources.csv_folder import read_csv
from skyledger.sources.csv_layouts import Dialect
from skyledger.sources.listing import DIGEST, MODIFIED, SIZE, FILE_STATE_COLUMNS
from skyledger.sources.store import (
    find_store,
    read_attachment,
    read_store,
    rewrite_files,
    write_store,
)
from skyledger.workspace import Stored, materialize_with_metrics

log = logging.getLogger(__name__)

STATUS = "status"
ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
UNCHANGED = "unchanged"
FILES_PER_STEP = 10_000

_FILE_STATE_TYPES = {
    FILE_PATH: "string",
    SIZE: "bigint",
    MODIFIED: "bigint",
    DIGEST: "string",
}


@dataclass(frozen=True)
class SyncResult:
    """The synced table and the detected ``status`` of each ``file_path``."""

    stages: DataFrame
    files: DataFrame


def sync_store(
    spark: SparkSession,
    source: str,
    store: str,
    *,
    trust_times: bool = True,
    files_per_step: int = FILES_PER_STEP,
    dialect: Dialect = Dialect(),
    codes: Sequence[str] = COMMERCIAL_CODES,
) -> SyncResult:
    """Update ``store`` to hold the clean records of the files currently in ``source``, with their source paths.

    Undocumented columns are stored as strings, since a later file could conflict with any inferred type. A column
    remains, filled with nulls, after the last file containing it is removed. A store with a different build config
    is rebuilt from scratch. A missing source folder raises an error instead of emptying the store.

    :param trust_times: pass ``False`` to hash every file, for tools that rewrite files but preserve modification times.
    :param files_per_step: approximate number of file changes per commit; committed steps survive an interruption.
    """
    check_source_outside_store(spark, source, store)
    listing_df = CsvFiles(spark, source).listed()
    build_config = {
        "follows": files.qualify_path(spark, source),
        "dialect": asdict(dialect),
        "codes": sorted(codes),
    }
    swap.complete_pending_swap(spark, store)
    if find_store(spark, store, build_config) is None:
        empty_stages_df = tables.create_empty_table(
            spark, {FILE_PATH: "string"} | STAGE_TYPES
        )
        empty_state_df = tables.create_empty_table(spark, _FILE_STATE_TYPES)
        write_store(
            empty_stages_df,
            store,
            max_files=None,
            built_from=build_config,
            attachments={SOURCES: empty_state_df},
        )

    file_changes = _detect_file_changes(
        read_attachment(spark, store, SOURCES), listing_df, trust_times
    )
    num_steps = math.ceil(file_changes.metrics["outdated"] / files_per_step)
    for step in range(num_steps):
        changes_df = file_changes.rows.filter(
            F.col("outdated") & (F.pmod(F.xxhash64(FILE_PATH), num_steps) == step)
        )
        _apply_file_changes(changes_df, source, store, dialect, codes)
    log.info("Synchronised %s with %s: %s", store, source, file_changes.metrics)
    return SyncResult(
        read_store(spark, store), file_changes.rows.select(FILE_PATH, STATUS)
    )


def _detect_file_changes(
    stored_state_df: DataFrame, listing_df: DataFrame, trust_times: bool
) -> Stored:
    """Return each tracked or listed file with its current state, its ``status`` and whether its stored state is ``outdated``."""
    unmodified_df = stored_state_df.join(listing_df, FILE_STATE_COLUMNS, "semi").filter(
        F.lit(trust_times)
    )
    current_state_df = unmodified_df.unionByName(
        listing.with_digests(listing_df.join(unmodified_df, FILE_PATH, "anti"))
    )
    previous_state_df = stored_state_df.select(
        FILE_PATH, F.struct(MODIFIED, DIGEST).alias("before")
    )
    status = (
        F.when(F.isnull("before"), ADDED)
        .when(F.isnull(DIGEST), REMOVED)
        .when(F.col(DIGEST) != F.col("before")[DIGEST], CHANGED)
        .otherwise(UNCHANGED)
    )
    is_outdated = (status != UNCHANGED) | ~F.col(MODIFIED).eqNullSafe(
        F.col("before")[MODIFIED]
    )
    diff_df = (
        current_state_df.join(previous_state_df, FILE_PATH, "full")
        .withColumns({STATUS: status, "outdated": is_outdated})
        .drop("before")
    )
    status_counts = {
        name: F.count_if(F.col(STATUS) == name)
        for name in (ADDED, REMOVED, CHANGED, UNCHANGED)
    }
    return materialize_with_metrics(
        diff_df, outdated=F.count_if("outdated"), **status_counts
    )


def _apply_file_changes(
    changes_df: DataFrame,
    source: str,
    store: str,
    dialect: Dialect,
    codes: Sequence[str],
) -> None:
    """Commit one step's file changes. The step size is bounded, so its paths are safe to collect and broadcast."""
    spark = changes_df.sparkSession
    status_by_path = dict(changes_df.select(FILE_PATH, STATUS).collect())
    paths_to_read = sorted(
        path for path, status in status_by_path.items() if status in (ADDED, CHANGED)
    )
    stale_paths_df = F.broadcast(
        changes_df.filter(F.col(STATUS).isin(CHANGED, REMOVED)).select(FILE_PATH)
    )
    files_to_rewrite = []
    if {CHANGED, REMOVED} & set(status_by_path.values()):
        file_mapping_df = read_store(spark, store).select(
            FILE_PATH, listing.relative_path(spark, store).alias("holder")
        )
        files_to_rewrite = [
            name
            for (name,) in file_mapping_df.join(stale_paths_df, FILE_PATH, "semi")
            .select("holder")
            .distinct()
            .collect()
        ]

    def merge_changes(df: DataFrame) -> DataFrame:
        retained_df = df.join(stale_paths_df, FILE_PATH, "anti")
        try:
            incoming_df = read_csv(
                spark, source, only_files=paths_to_read, with_path=True, dialect=dialect
            )
        except NoCsvFilesError:
            return retained_df
        return retained_df.unionByName(
            clean(incoming_df, codes), allowMissingColumns=True
        )

    unaffected_state_df = read_attachment(spark, store, SOURCES).join(
        F.broadcast(changes_df), FILE_PATH, "anti"
    )
    updated_state_df = unaffected_state_df.unionByName(
        changes_df.filter(F.col(STATUS) != REMOVED).select(*_FILE_STATE_TYPES)
    )
    rewrite_files(
        spark,
        store,
        files_to_rewrite,
        merge_changes,
        attachments={SOURCES: updated_state_df},
    )
