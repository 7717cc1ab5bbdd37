"""Helpers for file listings and small JSON records on any Hadoop file system the session can access."""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's fully qualified ``path``, size in bytes and modification time in nanoseconds."""

    path: str
    size: int
    modified: int


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized absolute path, including its scheme. The path need not exist."""
    return _resolve_filesystem(spark, path)[1].toString().rstrip("/")


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", str(path))


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant of it."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, path: str) -> Iterator[FileInfo]:
    """Recursively yield every file at or under ``path``, including hidden files that Spark's readers skip."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    pending_paths = [hadoop_path]
    while pending_paths:
        for status in fs.listStatus(pending_paths.pop()):
            if status.isDirectory():
                pending_paths.append(status.getPath())
            else:
                yield FileInfo(
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime() * 1_000_000,
                )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename each file or directory in order, without overwriting. Paths that were already moved are skipped."""
    if not targets:
        return
    fs, _ = _resolve_filesystem(spark, next(iter(targets)))
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    created_dirs = set()
    for source, target in targets.items():
        source_path = path_cls(source)
        target_path = path_cls(target)
        if fs.exists(target_path):
            if fs.exists(source_path):
                raise FileExistsError(
                    f"Cannot move {source} onto {target}. Is another job writing there?"
                )
            continue
        if (parent := target.rstrip("/").rpartition("/")[0]) not in created_dirs:
            fs.mkdirs(target_path.getParent())
            created_dirs.add(parent)
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target}")


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory at ``prefix`` plus a random suffix, and delete it on exit if it still exists.

    This is the only place the library deletes anything, so caller-supplied paths are never deleted.
    """
    path = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_record(
    spark: SparkSession, path: str, record: dict[str, Any], exclusive: bool = False
) -> None:
    """Write a small JSON file. If ``exclusive``, raise ``FileExistsError`` instead of overwriting."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    try:
        stream = fs.create(hadoop_path, not exclusive)
    except Py4JJavaError as error:
        if exclusive and fs.exists(hadoop_path):
            raise FileExistsError(path) from error
        raise
    try:
        stream.write(json.dumps(record, indent=1).encode("ascii"))
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON file. Return ``None`` if it is missing or only partially written."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


class Journal:
    """An append-only log of numbered records in a directory, read as a snapshot taken when it is opened.

    Records are never overwritten, so an interrupted writer corrupts only its own record. If two writers open
    the same snapshot, only one of them can append (optimistic concurrency control).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._names = [
            name
            for name in list_names(spark, folder)
            if re.fullmatch(r"\d+\.json", name)
        ]

    @property
    def next_number(self) -> int:
        """The sequence number of the next record."""
        return int(self._names[-1].removesuffix(".json")) + 1 if self._names else 1

    def newest_first(self) -> Iterator[dict[str, Any]]:
        """Iterate over the fully written records, newest first."""
        records = (
            read_record(self._spark, f"{self._folder}/{name}")
            for name in reversed(self._names)
        )
        return filter(None, records)

    def append(self, record: dict[str, Any]) -> None:
        """Append a record to the journal."""
        name = f"{self.next_number:010d}.json"
        try:
            write_record(self._spark, f"{self._folder}/{name}", record, exclusive=True)
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job has written to {self._folder} since this one opened it."
            ) from error
        self._names.append(name)
