"""Parquet tables with a manifest that records their completeness, schema and lineage.

A store is a standard Parquet directory, readable by any tool, plus a manifest; a directory without one is treated
as missing. Every write is staged, counted and validated before it is swapped in (see
:mod:`skyledger.sources.swap`), so a failed or interrupted write never loses the existing table.
"""

import logging
import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.names import quoted
from skyledger.operators.ranking import add_row_numbers
from skyledger.schema import FILE_PATH
from skyledger.sources import files, listing, swap
from skyledger.workspace import checkpoint

log = logging.getLogger(__name__)

# The default file count suits a stored sample; the target file size suits a large table.
DEFAULT_MAX_FILES = 8
TARGET_FILE_BYTES = 128 << 20

_MANIFEST = "_manifest.json"
_SUCCESS_MARKER = "_SUCCESS"
_ATTACHMENTS = "_attachments"
_QUARANTINED = "quarantined"
_SALT = "write_salt"
_SALT_BUCKETS = 8
_ROW_GROUPS_PER_FILE = 8
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 4
_SPAN = "write_span"
_RANGES_PER_FILE = 24
_SORT_BYTES_PER_FIELD = 8

_DATA_FILE_PATTERN = r"^([^/]+=[^/]*/)*[^_./][^/]*$"

# Matches the files that a complete or partial Spark write leaves in a directory and its partitions: data files,
# commit markers, checksums, store metadata, and the temporary output of unfinished tasks.
_STORE_FILE_PATTERN = re.compile(
    r"([^/]+=[^/]*/)*"
    r"(part-[^/]+\.parquet|_SUCCESS|_(started|committed)_\d+|\.[^/]+\.crc|_manifest\.json|_\w+/\d+\.json"
    r"|(_temporary|_attachments|\.spark-staging-[^/]+)/.+)"
)


class StoreError(RuntimeError):
    """Raised when a store cannot be written."""


@dataclass(frozen=True)
class Manifest:
    """Store metadata. ``rows`` is counted from the written files, so task retries cannot inflate it."""

    schema: dict[str, Any]
    built_from: Mapping[str, Any] | None
    partition_by: list[str]
    cluster_by: list[str] = field(default_factory=list)
    file_bytes: int = TARGET_FILE_BYTES
    attachments: dict[str, dict[str, Any]] = field(default_factory=dict)
    rows: int | None = None


@dataclass(frozen=True)
class DataSize:
    """The measured row count and Parquet size of a dataset."""

    rows: int
    size_bytes: int


def write_store(
    rows: DataFrame,
    path: str,
    *,
    max_files: int | None = DEFAULT_MAX_FILES,
    volume: DataSize | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    built_from: Mapping[str, Any] | None = None,
    attachments: Mapping[str, DataFrame] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the store at ``path`` with ``rows``, mark it complete and return the stored table.

    :param max_files: maximum number of output files. The default suits a sample. For a large table pass
        ``None``: each task then writes its own partition, without a shuffle.
    :param volume: size of the input. Without ``max_files``, it is used to target files of about ``file_bytes`` while
        keeping every core busy. With ``max_files``, it determines whether a file is too large to sort in memory.
    :param partition_by: columns to partition the output by; ``max_files`` is then ignored.
    :param cluster_by: columns to sort each file by, so that filters on them can skip row groups. Data that is too
        large to sort is range-partitioned on these columns instead, which also allows data skipping.
    :param built_from: lineage metadata, as plain values, that :func:`find_store` compares before reusing the store.
    :param attachments: side tables by name, replaced atomically with the data.
    :param check: validation callback that receives the staged data and may raise to abort the overwrite.
    :raises StoreError: if the write fails, or ``path`` contains something other than a store.
    """
    rows_per_file, range_partitioned = 0, False
    if partition_by:
        rows = repartition_for_write(rows, partition_by)
    elif (
        max_files
        and cluster_by
        and volume
        and _estimate_sort_bytes(rows, volume) > max_files * file_bytes
    ):
        rows = _range_partition(
            rows, cluster_by, max_files * _RANGES_PER_FILE
        ).coalesce(max_files)
        range_partitioned = True
    elif max_files is not None:
        # Coalescing would avoid this shuffle, but limit upstream reading and parsing to one task per output file.
        rows = rows.repartition(max_files)
    elif volume is not None:
        num_files = max(math.ceil(volume.size_bytes / file_bytes), 1)
        rows = rows.coalesce(
            max(num_files, rows.sparkSession.sparkContext.defaultParallelism)
        )
        rows_per_file = math.ceil(1.5 * volume.rows / num_files)
    manifest = Manifest(
        rows.schema.jsonValue(),
        built_from,
        list(partition_by),
        list(cluster_by),
        file_bytes,
    )
    return _overwrite_store(
        rows, path, manifest, attachments or {}, check, rows_per_file, range_partitioned
    )


def repartition_for_write(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shuffle rows so that a write partitioned by ``columns`` gives few files of a good size.

    Each value is dealt over a few tasks. Adaptive execution then merges the small ones and splits
    those of a dominant value further.
    """
    salted_df = rows.withColumn(_SALT, F.spark_partition_id() % _SALT_BUCKETS)
    return salted_df.hint("rebalance", *columns, _SALT).drop(_SALT)


def write_with_quarantine(
    rows: DataFrame, is_rejected: Column, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows with ``is_rejected`` as the ``quarantined`` partition; return the stored valid and rejected rows.

    Both partitions are written in a single pass and committed atomically. Each task keeps one file open per
    partition, so it buffers at most one row group for each, regardless of its input size.
    """
    flagged_df = rows.withColumn(_QUARANTINED, is_rejected)
    with _concurrent_partition_writers(rows.sparkSession):
        df = _overwrite_store(
            flagged_df,
            path,
            Manifest(flagged_df.schema.jsonValue(), None, [_QUARANTINED]),
            {},
        )
    return df.filter(~F.col(_QUARANTINED)).drop(_QUARANTINED), df.filter(
        _QUARANTINED
    ).drop(_QUARANTINED)


def append_to_store(rows: DataFrame, path: str) -> None:
    """Atomically append ``rows`` to a store. Each task writes its own files; existing data files are untouched."""
    rewrite_files(
        rows.sparkSession,
        path,
        [],
        lambda empty_df: empty_df.unionByName(rows, allowMissingColumns=True),
    )


def rewrite_files(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    change: Callable[[DataFrame], DataFrame],
    *,
    keeps_rows: bool = False,
    attachments: Mapping[str, DataFrame] | None = None,
) -> None:
    """Rewrite the named files (see :func:`list_data_files`) by applying ``change``, and replace any given attachments.

    Each task writes its own files. ``change`` may append columns, which are null in all other rows, but must not
    alter or drop any. If ``keeps_rows`` is set, the rewrite is rejected unless it preserves the row count.
    """
    with _open_staging(spark, path) as staging:
        manifest = describe_store(spark, path)
        old_df = _scan(spark, path, manifest, names)
        new_df = change(old_df)
        if new_df.dtypes[: len(old_df.columns)] != old_df.dtypes:
            raise StoreError(
                f"The columns of {path} are {old_df.dtypes}, which {new_df.dtypes} does not begin with."
            )
        manifest = replace(manifest, schema=new_df.schema.jsonValue())
        row_delta = (
            _write_staged_rows(new_df, staging, manifest).count() - old_df.count()
        )
        if keeps_rows and row_delta:
            raise StoreError(
                f"Rewriting files of {path} would change its rows by {row_delta:+}."
            )
        _commit_file_swap(
            staging,
            manifest,
            row_delta,
            names,
            _list_data_file_names(spark, staging.content),
            attachments or {},
        )


def replace_partitions(
    rows: DataFrame, path: str, emptied: Sequence[Mapping[str, int]] = ()
) -> None:
    """Atomically overwrite the partitions present in ``rows`` and clear those listed in ``emptied``.

    Other partitions are untouched. Columns missing from ``rows`` are filled with null.
    """
    spark = rows.sparkSession
    with _open_staging(spark, path) as staging:
        manifest = describe_store(spark, path)
        empty_df = _scan(spark, path, manifest, [])
        aligned_df = empty_df.unionByName(rows, allowMissingColumns=True).to(
            empty_df.schema
        )
        staged_df = _write_staged_rows(
            repartition_for_write(aligned_df, manifest.partition_by), staging, manifest
        )
        incoming = sorted(
            {
                name.rpartition("/")[0]
                for name in _list_data_file_names(spark, staging.content)
            }
        )
        to_clear = [
            "/".join(
                f"{column}={int(spec[column])}" for column in manifest.partition_by
            )
            for spec in emptied
        ]
        outgoing = [
            folder
            for folder in sorted({*incoming, *to_clear})
            if files.exists(spark, f"{path}/{folder}")
        ]
        row_delta = staged_df.count() - _scan(spark, path, manifest, outgoing).count()
        _commit_file_swap(staging, manifest, row_delta, outgoing, incoming, {})


def find_store(
    spark: SparkSession, path: str, *built_from: Mapping[str, Any]
) -> DataFrame | None:
    """Return the store at ``path`` if it is complete and its lineage equals one of ``built_from``, if any are given."""
    folders, manifest = _load_store_metadata(spark, path)
    if manifest is None or (built_from and manifest.built_from not in built_from):
        return None
    return reduce(
        DataFrame.union, (_scan(spark, folder, manifest) for folder in folders)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store at ``path``, preserving the column order and types it was written with.

    Even after an interrupted swap, this returns a complete table: either the old version or the new one.
    """
    return _require_found(find_store(spark, path), path)


def describe_store(spark: SparkSession, path: str) -> Manifest:
    """Return the manifest of the store at ``path``, computing the row count if it is missing."""
    manifest = _require_found(_load_store_metadata(spark, path)[1], path)
    return (
        replace(manifest, rows=read_store(spark, path).count())
        if manifest.rows is None
        else manifest
    )


def read_attachment(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """Read the named side table of the store at ``path``, or return ``None`` if it does not exist."""
    folders, manifest = _load_store_metadata(spark, path)
    if name not in _require_found(manifest, path).attachments:
        return None
    reader = spark.read.schema(StructType.fromJson(manifest.attachments[name]))
    return reader.parquet(
        files.literal(_find_path(spark, folders, f"{_ATTACHMENTS}/{name}"))
    )


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List a store's data files, excluding metadata and attachments."""
    return listing.list_files(spark, path).rows.filter(
        F.col(FILE_PATH).rlike(_DATA_FILE_PATTERN)
    )


def _estimate_sort_bytes(rows: DataFrame, volume: DataSize) -> int:
    """Return a lower bound on the in-memory size, where data is uncompressed and even a null takes 8 bytes."""
    return max(
        volume.size_bytes, volume.rows * len(rows.columns) * _SORT_BYTES_PER_FIELD
    )


def _range_partition(
    rows: DataFrame, columns: Sequence[str], num_ranges: int
) -> DataFrame:
    """Range-partition rows by ``columns`` into ``num_ranges`` equal-sized partitions, without sorting them.

    A skewed key is spread over several partitions. Boundaries come from counts over the key columns alone, whereas
    Spark's range partitioning would compute every column twice.
    """
    key = F.struct(*map(quoted, columns))
    key_counts = rows.groupBy(key.alias("key")).agg(F.count("*").alias("size"))
    key_offsets = add_row_numbers(
        key_counts, [F.col("key")], running_sums={"stop": "size"}
    )
    span = F.col(_SPAN)
    spans = checkpoint(
        key_offsets.select(F.struct("key", "size", "stop").alias(_SPAN)),
        rows=F.max(span["stop"]),
    )
    hashable_cols = (
        quoted(name)
        for name, data_type in rows.dtypes
        if not re.search("map<|variant", data_type)
    )
    position = span["stop"] - 1 - F.pmod(F.xxhash64(*hashable_cols), span["size"])
    range_id = (position * num_ranges / (spans.metrics["rows"] or 1)).cast("int")
    return (
        rows.join(spans.as_lookup(), key == span["key"], "left")
        .repartitionById(num_ranges, range_id)
        .drop(_SPAN)
    )


@contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers. By default, a task first sorts all of its rows by partition."""
    previous_limit = spark.conf.get(_MAX_WRITERS_KEY)
    spark.conf.set(_MAX_WRITERS_KEY, max(int(previous_limit), _MAX_CONCURRENT_WRITERS))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_KEY, previous_limit)


@contextmanager
def _open_staging(spark: SparkSession, path: str) -> Iterator[swap.StagedChange]:
    try:
        with swap.draft(spark, path) as staging:
            yield staging
    except (PySparkException, Py4JJavaError) as error:
        raise StoreError(f"Could not write the store {path}: {error}") from error


def _overwrite_store(
    rows: DataFrame,
    path: str,
    manifest: Manifest,
    attachments: Mapping[str, DataFrame],
    check: Callable[[DataFrame], None] | None = None,
    rows_per_file: int = 0,
    range_partitioned: bool = False,
) -> DataFrame:
    spark = rows.sparkSession
    with _open_staging(spark, path) as staging:
        _validate_overwrite_target(spark, path)
        staged_df = _write_staged_rows(
            rows, staging, manifest, rows_per_file, range_partitioned
        )
        manifest = replace(manifest, rows=staged_df.count())
        if check:
            check(staged_df)
        _write_metadata(staging, manifest, attachments)
        staging.replace_all()
    log.info(
        "Stored %d rows of %d columns in %s", manifest.rows, len(rows.columns), path
    )
    return _scan(spark, path, manifest)


def _commit_file_swap(
    staging: swap.StagedChange,
    manifest: Manifest,
    row_delta: int,
    outgoing: Sequence[str],
    incoming: Sequence[str],
    attachments: Mapping[str, DataFrame],
) -> None:
    _write_metadata(
        staging, replace(manifest, rows=manifest.rows + row_delta), attachments
    )
    # Move _SUCCESS out first and in last, so that external readers can tell when the directory is incomplete.
    metadata_paths = [
        _SUCCESS_MARKER,
        _MANIFEST,
        *(f"{_ATTACHMENTS}/{name}" for name in attachments),
    ]
    staging.exchange(
        [*metadata_paths, *outgoing], [*incoming, *reversed(metadata_paths)]
    )


def _write_staged_rows(
    rows: DataFrame,
    staging: swap.StagedChange,
    manifest: Manifest,
    rows_per_file: int = 0,
    range_partitioned: bool = False,
) -> DataFrame:
    """Write rows to the staging directory and read them back. The sort is skipped if they are ``range_partitioned``."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        "maxRecordsPerFile": rows_per_file,
    }
    if manifest.cluster_by and not range_partitioned:
        rows = rows.sortWithinPartitions(
            *map(quoted, dict.fromkeys([*manifest.partition_by, *manifest.cluster_by]))
        )
    if manifest.cluster_by:
        options["parquet.block.size"] = manifest.file_bytes // _ROW_GROUPS_PER_FILE
    rows.write.options(**options).parquet(
        staging.content, partitionBy=manifest.partition_by
    )
    return _scan(staging.spark, staging.content, manifest)


def _write_metadata(
    staging: swap.StagedChange, manifest: Manifest, attachments: Mapping[str, DataFrame]
) -> None:
    for name, df in attachments.items():
        df.write.parquet(f"{staging.content}/{_ATTACHMENTS}/{name}")
    schemas = manifest.attachments | {
        name: df.schema.jsonValue() for name, df in attachments.items()
    }
    files.write_record(
        staging.spark,
        f"{staging.content}/{_MANIFEST}",
        asdict(replace(manifest, attachments=schemas)),
    )


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than a store or files left by a Parquet write."""
    if not files.exists(spark, path) or _load_store_metadata(spark, path)[1]:
        return
    root = files.qualify_path(spark, path) + "/"
    for file in files.walk(spark, path):
        if not file.path.startswith(root) or not _STORE_FILE_PATTERN.fullmatch(
            file.path.removeprefix(root)
        ):
            raise StoreError(
                f"Refusing to replace {path}: {file.path} is not part of a Parquet store."
            )


def _load_store_metadata(
    spark: SparkSession, path: str
) -> tuple[list[str], Manifest | None]:
    folders = swap.resolve_content_folders(spark, path)
    marker_path, manifest_path = (
        _find_path(spark, folders, name) for name in (_SUCCESS_MARKER, _MANIFEST)
    )
    record = marker_path and manifest_path and files.read_record(spark, manifest_path)
    return folders, Manifest(**record) if record else None


def _find_path(spark: SparkSession, folders: Sequence[str], name: str) -> str | None:
    return next(
        (
            f"{folder}/{name}"
            for folder in folders
            if files.exists(spark, f"{folder}/{name}")
        ),
        None,
    )


def _require_found(result: Any, path: str) -> Any:
    if result is None:
        raise FileNotFoundError(f"No complete store at {path}")
    return result


def _list_data_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Collect one write's file names to the driver, which renames each file anyway, as it did at job commit."""
    return sorted(
        list_data_files(spark, folder)
        .select(FILE_PATH)
        .toArrow()[FILE_PATH]
        .to_pylist()
    )


def _scan(
    spark: SparkSession,
    folder: str,
    manifest: Manifest,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read a directory, optionally restricted to the files and partitions in ``names``."""
    schema = StructType.fromJson(manifest.schema)
    if names is None:
        df = spark.read.schema(schema).parquet(files.literal(folder))
    else:
        reader = spark.read.schema(schema).option("basePath", str(folder))
        df = reader.parquet(*(files.literal(f"{folder}/{name}") for name in names))
    return df.selectExpr(*map(quoted, schema.names)) if manifest.partition_by else df
