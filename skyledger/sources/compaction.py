"""Compaction of the small files that appended deliveries leave in a store.

A file is *small* if it is under half the target size, and a folder is compact if it has at most one small file.
Planning uses only the file listing: each remaining folder's small files are sorted oldest first, to keep deliveries
together, and grouped into bins (*packs*) of roughly the target size. Each bin is rewritten as one file.
Larger files are never read, so the cost is proportional to the data appended since the last compaction.
"""

import logging
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.ranking import add_row_numbers
from skyledger.schema import FILE_PATH, POSITION
from skyledger.sources import listing, swap
from skyledger.sources.listing import MODIFIED, SIZE
from skyledger.sources.store import (
    TARGET_FILE_BYTES,
    list_data_files,
    describe_store,
    rewrite_files,
)
from skyledger.workspace import Stored, materialize_with_metrics

log = logging.getLogger(__name__)

FOLDER = "folder"
FILES_PER_STEP = 10_000

_PACK = "compaction_pack"
_STEP = "compaction_step"
_SOURCE_FILE = "compaction_file"


@dataclass(frozen=True)
class CompactionResult:
    """The number and total size of the files a compaction replaced, and the number of files it wrote."""

    files_replaced: int = 0
    bytes_replaced: int = 0
    files_written: int = 0


def compact(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    files_per_step: int = FILES_PER_STEP,
) -> CompactionResult:
    """Merge small files until every folder of the store at ``path`` is compact. Rows and schema are unchanged.

    Work is committed in steps of about ``files_per_step`` files, which bounds the paths held on the driver.
    A step's files are removed only after their replacements are written and the row counts match. An interrupted
    compaction keeps its completed steps, and nothing is written to a store that is already compact.

    Merged files are often much smaller than the sum of their inputs, so planning repeats until the plan is empty.
    """
    if target_bytes < 1 or files_per_step < 2:
        raise ValueError(
            "The target size must be positive, and a step has two files at least."
        )
    swap.complete_pending_swap(spark, path)
    describe_store(spark, path)
    files_replaced = bytes_replaced = files_written = 0
    while (
        plan := _plan_compaction(
            list_data_files(spark, path), target_bytes, files_per_step
        )
    ).count:
        for step in sorted(plan.metrics["steps"]):
            files_written += _compact_files(
                spark, path, plan.rows.filter(F.col(_STEP) == step).toArrow()
            )
        files_replaced = files_replaced + plan.count
        bytes_replaced = bytes_replaced + plan.metrics["size"]
    log.info(
        "Compacted %d files of %d bytes into %d in %s",
        files_replaced,
        bytes_replaced,
        files_written,
        path,
    )
    return CompactionResult(files_replaced, bytes_replaced, files_written)


def count_files_by_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return a snapshot of the number of data ``files`` and their total ``bytes`` in each ``folder`` of a store."""
    return (
        list_data_files(spark, path)
        .groupBy(_folder())
        .agg(F.count("*").alias("files"), F.sum(SIZE).alias("bytes"))
    )


def _folder() -> Column:
    return F.regexp_replace(FILE_PATH, "/?[^/]*$", "").alias(FOLDER)


def _plan_compaction(
    files_df: DataFrame, target_bytes: int, files_per_step: int
) -> Stored:
    """Select the files to merge and assign each to a bin and a step.

    A bin's ID is the global row number of its first file, which also determines its step. Each file's weight is at
    least ``target_bytes // files_per_step``, so that a bin of tiny files does not exceed the step size.
    """
    weight = F.greatest(F.col(SIZE), F.lit(target_bytes // files_per_step))
    small_files_df = files_df.filter(2 * F.col(SIZE) < target_bytes).select(
        *listing.FILE_STATE_COLUMNS, _folder(), weight.alias("weight")
    )
    sort_keys = [F.col(MODIFIED), F.col(FILE_PATH)]
    cumulative_df = add_row_numbers(
        small_files_df, sort_keys, within=[FOLDER], running_sums={"end": "weight"}
    ).drop(POSITION)
    binned_df = cumulative_df.withColumn(
        "cut", F.expr(f"(end - weight) div {target_bytes}")
    )
    bin_window = Window.partitionBy(FOLDER, "cut")
    assignments_df = add_row_numbers(binned_df, [F.col(FOLDER), *sort_keys]).select(
        FILE_PATH,
        SIZE,
        F.min(POSITION).over(bin_window).alias(_PACK),
        F.count("*").over(bin_window).alias("files"),
    )
    plan_df = assignments_df.filter("files > 1").withColumn(
        _STEP, F.expr(f"{_PACK} div {files_per_step}")
    )
    return materialize_with_metrics(
        plan_df, steps=F.collect_set(_STEP), size=F.sum(SIZE)
    )


def _compact_files(spark: SparkSession, path: str, step: pa.Table) -> int:
    """Rewrite a step's files with one task per bin, and return the number of bins."""
    bin_ids = pc.unique(step[_PACK])
    file_bins_df = spark.createDataFrame(
        pa.table(
            {_SOURCE_FILE: step[FILE_PATH], _PACK: pc.index_in(step[_PACK], bin_ids)}
        )
    )

    def repartition_by_bin(df: DataFrame) -> DataFrame:
        with_source_df = df.withColumn(_SOURCE_FILE, listing.relative_path(spark, path))
        return (
            with_source_df.join(F.broadcast(file_bins_df), _SOURCE_FILE)
            .repartitionById(len(bin_ids), _PACK)
            .drop(*file_bins_df.columns)
        )

    rewrite_files(
        spark, path, step[FILE_PATH].to_pylist(), repartition_by_bin, keeps_rows=True
    )
    return len(bin_ids)
