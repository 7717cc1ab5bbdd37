"""Distributed file listing and change detection for directory trees."""

import hashlib
import itertools
import math
import re
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import FILE_PATH
from skyledger.sources import files, task_files
from skyledger.workspace import Stored, checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH = "path"
SIZE = "size"
MODIFIED = "modified"
DIGEST = "digest"
BLOCK = "block"

# Metadata that is available without opening the file.
FILE_STATE_COLUMNS = [FILE_PATH, SIZE, MODIFIED]

_ARROW_SCHEMA = pa.schema(
    {FILE_PATH: pa.string(), PATH: pa.string(), SIZE: pa.int64(), MODIFIED: pa.int64()}
)
_DDL_SCHEMA = f"{FILE_PATH} string, {PATH} string, {SIZE} long, {MODIFIED} long"

# Each task is assigned up to this many directories, lists up to this many more, and returns the rest
# to be redistributed in the next round.
_FOLDERS_PER_TASK = 128
_ROWS_PER_BATCH = 100_000
_DIGEST_BLOCK_BYTES = 32 << 20


def list_files(
    spark: SparkSession, root: str, only: Sequence[str] | None = None, **metrics: Column
) -> Stored:
    """List every file at or under ``root`` as ``file_path``, fully qualified ``path``, ``size`` and ``modified``.

    Hidden files are included. ``file_path`` is relative to the root, or is the file name if the root is a file.
    Timestamps are in nanoseconds. ``only`` restricts the listing to the given relative paths. ``metrics`` are
    aggregated over the rows as they are materialized.

    A small tree is listed by a single task. A large one fans out over multiple rounds without collecting rows to
    the driver. Only file systems that Arrow cannot open are listed on the driver, and checkpointed in batches.
    """
    root, starts = files.qualify_path(spark, root), [""] if only is None else list(only)
    try:
        task_files.resolve_filesystem(root)
    except task_files.UnsupportedFileSystemError:
        return checkpoint(_list_with_hadoop(spark, root, starts), **metrics)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _walk(
                root,
                [name for batch in batches for name in batch[FILE_PATH].to_pylist()],
            )
        )

    pending_df = spark.createDataFrame(
        pa.table([pa.array(starts, pa.string())], names=[FILE_PATH])
    )
    pending_df = pending_df.coalesce(len(starts) // _FOLDERS_PER_TASK + 1)
    round_dfs = []
    while True:
        entries = checkpoint(
            pending_df.mapInArrow(list_partition, _DDL_SCHEMA),
            unlisted=F.count_if(F.isnull(SIZE)),
            **metrics,
        )
        round_dfs.append(entries.parts.filter(F.isnotnull(SIZE)))
        num_pending = entries.metrics.pop("unlisted")
        if not num_pending:
            return (
                entries
                if len(round_dfs) == 1
                else checkpoint(reduce(DataFrame.union, round_dfs), **metrics)
            )
        num_tasks = max(
            math.ceil(num_pending / _FOLDERS_PER_TASK),
            min(num_pending, spark.sparkContext.defaultParallelism),
        )
        pending_df = entries.parts.filter(F.isnull(SIZE)).repartition(
            num_tasks, FILE_PATH
        )


def relative_path(
    spark: SparkSession, root: str, uri: str = "_metadata.file_path"
) -> Column:
    """Convert the file URI of rows read from under ``root`` to the relative ``file_path`` used in listings."""
    scheme_and_host = r"^[^/]*(//[^/]*)?"
    root_uri = files.qualify_path(spark, root)
    root_path = re.sub(scheme_and_host, "", root_uri)
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    decoded_path = F.regexp_replace(
        decoded_uri, f"{scheme_and_host}(\\Q{root_path}\\E/|.*/)", ""
    )
    # Fast path: this is evaluated per row, and most paths need neither URL decoding nor the regex.
    is_plain_path = F.col(uri).startswith(f"{root_uri}/") & ~F.col(uri).contains("%")
    return F.when(is_plain_path, F.substr(uri, F.lit(len(root_uri) + 2))).otherwise(
        decoded_path
    )


def split_into_blocks(
    files_df: DataFrame, block_bytes: int, num_tasks: int
) -> DataFrame:
    """Explode each file into one row per ``block`` start offset, so large files can be split across tasks."""
    offsets = F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col(SIZE) - 1, F.lit(0)), F.lit(block_bytes)
    )
    return files_df.withColumn(BLOCK, F.explode(offsets)).repartition(max(num_tasks, 1))


def with_digests(files_df: DataFrame) -> DataFrame:
    """Return each file's metadata with a 128-bit content ``digest``, computed block by block in parallel."""

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = list(
                map(_block_digest, batch[PATH].to_pylist(), batch[BLOCK].to_pylist())
            )
            yield batch.select(FILE_STATE_COLUMNS).append_column(
                DIGEST, pa.array(digests, pa.list_(pa.int64()))
            )

    checkpointed = checkpoint(files_df, total=F.coalesce(F.sum(SIZE), F.lit(0)))
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        checkpointed.metrics["total"] // (8 * _DIGEST_BLOCK_BYTES),
        min(checkpointed.count, parallelism),
    )
    blocks_df = split_into_blocks(checkpointed.rows, _DIGEST_BLOCK_BYTES, num_tasks)
    hashed_df = blocks_df.mapInArrow(
        hash_blocks,
        f"{FILE_PATH} string, {SIZE} long, {MODIFIED} long, {DIGEST} array<long>",
    )
    digest_halves = (F.bit_xor(F.col(DIGEST)[i]) for i in range(2))
    return hashed_df.groupBy(*FILE_STATE_COLUMNS).agg(
        F.format_string("%016x%016x", *digest_halves).alias(DIGEST)
    )


def listings_differ(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether any file is missing from either listing or differs in size or modification time."""
    return (
        not left_df.select(FILE_STATE_COLUMNS)
        .union(right_df.select(FILE_STATE_COLUMNS))
        .groupBy(*FILE_STATE_COLUMNS)
        .count()
        .filter("count = 1")
        .isEmpty()
    )


def _walk(root: str, start_paths: list[str]) -> Iterator[tuple]:
    """Yield the files under ``start_paths`` breadth-first, then any directories left unlisted, with a null size."""
    fs, root_path = task_files.resolve_filesystem(root)
    pending_dirs = deque()

    def visit_entry(name: str, entry: pyarrow.fs.FileInfo) -> Iterator[tuple]:
        if entry.is_file:
            yield name or entry.base_name, f"{root}/{name}".rstrip(
                "/"
            ), entry.size, entry.mtime_ns
        elif entry.type == pyarrow.fs.FileType.Directory:
            pending_dirs.append(name)

    for name, entry in zip(
        start_paths,
        fs.get_file_info([f"{root_path}/{name}".rstrip("/") for name in start_paths]),
    ):
        if entry.type == pyarrow.fs.FileType.NotFound:
            raise FileNotFoundError(f"{root}/{name}")
        yield from visit_entry(name, entry)
    for _ in range(len(pending_dirs) + _FOLDERS_PER_TASK):
        if pending_dirs:
            directory = pending_dirs.popleft()
            for entry in task_files.entries_of(fs, f"{root_path}/{directory}"):
                yield from visit_entry(
                    f"{directory}/{entry.base_name}".lstrip("/"), entry
                )
    yield from ((directory, None, None, None) for directory in pending_dirs)


def _list_with_hadoop(
    spark: SparkSession, root: str, starts: Sequence[str]
) -> DataFrame:
    def to_row(file_info: files.FileInfo) -> tuple:
        return (
            file_info.path[len(root) + 1 :] or file_info.path.rpartition("/")[2],
            *file_info,
        )

    rows = (
        to_row(file_info)
        for start in starts
        for file_info in files.walk(spark, f"{root}/{start}")
    )
    batch_dfs = (
        checkpoint(spark.createDataFrame(pa.table(batch))).parts
        for batch in _to_record_batches(rows)
    )
    return reduce(
        DataFrame.union, batch_dfs, spark.createDataFrame(_ARROW_SCHEMA.empty_table())
    )


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_ARROW_SCHEMA)


def _block_digest(path: str, start: int) -> list[int]:
    with task_files.open_input_file(path) as file:
        hasher = hashlib.sha256(file.read_at(_DIGEST_BLOCK_BYTES, start))
    hasher.update(start.to_bytes(8, "big"))
    return [
        int.from_bytes(hasher.digest()[offset : offset + 8], "big", signed=True)
        for offset in (0, 8)
    ]
