"""A streaming source that discovers new files in a directory tree, regardless of their name or age.

Spark's file source skips names that start with ``_`` or ``.``. This source groups new files into numbered
*deliveries* of bounded size and records each in a write-ahead log before reporting it. The offset is the delivery
count, so a micro-batch reads only its own deliveries, and a replayed batch gets the same files.
"""

import hashlib
import itertools
import json
import sys
import time
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from skyledger.sources import files, task_files
from skyledger.sources.task_files import entries_of

# Pickle this module by value so that Spark's Python workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELIVERY, PATHS = "delivery", "paths"

# Directory mtime resolution can be this coarse, so a file added this soon after another may not change the mtime.
_SETTLING_SECONDS = 2


def arrivals(
    spark: SparkSession,
    inbox: str,
    log: str,
    ending: str = "",
    files_per_delivery: int = 1_000,
) -> DataFrame:
    """Stream ``delivery`` numbers with the relative ``paths`` of new files in ``inbox`` that end with ``ending``.

    Each path is reported once. Deliveries are recorded in the ``log`` directory, which must be kept with the
    stream's checkpoint. Both directories must be accessible through Arrow.
    """
    spark.dataSource.register(_FileArrivalSource)
    folders = {
        "inbox": files.qualify_path(spark, inbox),
        "log": files.qualify_path(spark, log),
    }
    return (
        spark.readStream.format(_FileArrivalSource.name())
        .options(**folders, ending=ending, size=files_per_delivery)
        .load()
    )


class _FolderState(NamedTuple):
    """A directory's mtime, when it was first seen, whether it had settled by the last listing, and subdirectories."""

    modified: int | None
    since: float
    settled: bool
    children: list[str]


class FileWatcher:
    """Polls for new files. Reads the log once, then keeps a 16-byte hash of each logged path in memory.

    Adding a file updates its directory's mtime, so directories with a stable mtime are not listed again. A poll
    therefore costs one stat call per directory plus a listing of those that changed. Object stores have no
    directory mtime and are always listed in full.
    """

    def __init__(self, inbox: str, log: str, ending: str, size: int):
        self._system, self._top = task_files.resolve_filesystem(inbox)
        self._log = log
        self._ending = ending
        self._size = size
        self._folders: dict[str, _FolderState] = {}
        self.deliveries = sum(
            entry.extension == "json"
            for entry in entries_of(*task_files.resolve_filesystem(log))
        )
        logged_hashes = (
            _hash_paths(_paths_of(log, delivery_id))
            for delivery_id in range(self.deliveries)
        )
        self._seen = np.sort(np.concatenate([_hash_paths([""]), *logged_hashes]))

    def poll(self) -> int:
        """Record newly discovered files in the log and return the total number of deliveries."""
        new_paths, hashes = self._new_files(), []
        while paths := list(itertools.islice(new_paths, self._size)):
            task_files.write_if_absent(
                f"{self._log}/{self.deliveries}.json", json.dumps(paths).encode()
            )
            self.deliveries += 1
            hashes.append(_hash_paths(paths))
        if hashes:
            new_hashes = np.sort(np.concatenate(hashes))
            self._seen = np.insert(
                self._seen, np.searchsorted(self._seen, new_hashes), new_hashes
            )
        return self.deliveries

    def _new_files(self) -> Iterator[str]:
        previous_states, self._folders, stack = self._folders, {}, [""]
        while stack:
            folder = stack.pop()
            mtime, state = self._system.get_file_info(
                f"{self._top}/{folder}"
            ).mtime_ns, previous_states.get(folder)
            is_unchanged = (
                state is not None and mtime is not None and mtime == state.modified
            )
            if not (is_unchanged and state.settled):
                now = time.monotonic()
                since, entries = state.since if is_unchanged else now, entries_of(
                    self._system, f"{self._top}/{folder}"
                )
                subdirs = [
                    entry.base_name
                    for entry in entries
                    if entry.type == pyarrow.fs.FileType.Directory
                ]
                state = _FolderState(
                    mtime, since, now - since >= _SETTLING_SECONDS, subdirs
                )
                yield from self._unseen(
                    sorted(
                        folder + entry.base_name for entry in entries if entry.is_file
                    )
                )
            self._folders[folder] = state
            stack += [f"{folder}{name}/" for name in state.children]

    def _unseen(self, paths: list[str]) -> Iterator[str]:
        paths = [path for path in paths if path.endswith(self._ending)]
        hashes = _hash_paths(paths)
        return itertools.compress(
            paths,
            self._seen.take(np.searchsorted(self._seen, hashes), mode="clip") != hashes,
        )


class _FileArrivalSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "skyledger_arrivals"

    def schema(self) -> str:
        return f"{DELIVERY} long, {PATHS} array<string>"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileArrivalReader(self.options)


class _FileArrivalReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self._options = dict(options)

    @cached_property
    def _watch(self) -> FileWatcher:
        return FileWatcher(
            *(self._options[name] for name in ("inbox", "log", "ending")),
            int(self._options["size"]),
        )

    def initialOffset(self) -> dict[str, int]:
        return {"deliveries": 0}

    def latestOffset(self) -> dict[str, int]:
        return {"deliveries": self._watch.poll()}

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        return list(map(InputPartition, range(start["deliveries"], end["deliveries"])))

    def read(self, partition: InputPartition) -> Iterator[tuple[int, list[str]]]:
        yield partition.value, _paths_of(self._options["log"], partition.value)


def _paths_of(log: str, delivery_id: int) -> list[str]:
    return json.loads(task_files.mapped(f"{log}/{delivery_id}.json").to_pybytes())


def _hash_paths(paths: list[str]) -> np.ndarray:
    return np.array(
        [hashlib.blake2b(path.encode(), digest_size=16).digest() for path in paths],
        "S16",
    )
