"""A versioned Parquet table with atomic commits, so readers never see a partial update.

An update writes new data files and then one small commit record, which lists the files of the new version
and the batches applied to it. The previous version stays current until that record exists, so a job can
be interrupted at any point and safely rerun. Files are never modified or deleted, and a table supports one
writer at a time.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources import files
from skyledger.sources.store import repartition_for_write

_SLICE = "slice_no"


class VersionedTable:
    """A snapshot of the table at ``path``, as of when this instance was created or last committed.

    ``slice_by`` is a non-null integer expression with at most a few thousand distinct values. The table is
    partitioned by it, so an update reads and rewrites only the affected partitions (*slices*).
    """

    def __init__(self, spark: SparkSession, path: str, slice_by: Column | None = None):
        self.spark = spark
        self.path = str(path)
        self.slice_by = F.lit(0) if slice_by is None else slice_by
        self._commits = files.Journal(spark, f"{self.path}/commits")
        self._state = next(
            self._commits.newest_first(), {"version": 0, "folders": {}, "applied": {}}
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._state["version"] > 0

    def has_applied(self, source: str, number: int = 0) -> bool:
        """Return whether batch ``number`` of ``source`` has been applied. Batch numbers must increase per source."""
        return self._state["applied"].get(source, -1) >= number

    def slices(self) -> list[int]:
        """Return the IDs of the non-empty partitions."""
        return sorted(map(int, self._state["folders"]))

    def read(self, slices: Iterable[int] | None = None) -> DataFrame:
        """Read this version, optionally restricted to the partitions in ``slices``."""
        if not self.exists():
            raise FileNotFoundError(f"No committed table at {self.path}")
        folders = self._state["folders"]
        slice_ids = (
            folders
            if slices is None
            else [str(slice_id) for slice_id in slices if str(slice_id) in folders]
        )
        paths = [
            files.literal(f"{self.path}/{folders[slice_id]}/{_SLICE}={slice_id}")
            for slice_id in slice_ids
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._state["schema"])
        ).parquet(*paths)

    def read_latest(self) -> DataFrame:
        """Read the latest version, including commits made by other jobs since this snapshot."""
        return VersionedTable(self.spark, self.path).read()

    def commit(
        self,
        df: DataFrame,
        slices: Iterable[int] | None = None,
        source: str | None = None,
        number: int = 0,
    ) -> None:
        """Overwrite the partitions in ``slices``, or the whole table, with ``df`` and record the batch as applied.

        The data is shuffled into a few files per partition.
        """
        self._publish(
            repartition_for_write(df.withColumn(_SLICE, self.slice_by), [_SLICE]),
            slices,
            source,
            number,
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as a new partition with an ID below all others. Existing data is not read or rewritten."""
        slice_id = min([0, *self.slices()]) - 1
        self._publish(df.withColumn(_SLICE, F.lit(slice_id)), [slice_id], None, 0)

    def _publish(
        self,
        df: DataFrame,
        slices: Iterable[int] | None,
        source: str | None,
        number: int,
    ) -> None:
        version = self._commits.next_number
        folder = f"data/{version}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}", partitionBy=_SLICE)

        written = {name.removeprefix(f"{_SLICE}=") for name in self._slices_in(folder)}
        replaced = (
            {*self._state["folders"], *written}
            if slices is None
            else set(map(str, slices))
        )
        if not written <= replaced:
            raise ValueError(
                f"Rows fall into slices {sorted(written - replaced)}, which are not being replaced."
            )
        unchanged = {
            slice_id: path
            for slice_id, path in self._state["folders"].items()
            if slice_id not in replaced
        }
        state = {
            "version": version,
            "schema": df.drop(_SLICE).schema.jsonValue(),
            "folders": unchanged | dict.fromkeys(sorted(written), folder),
            "applied": self._state["applied"]
            | ({} if source is None else {source: number}),
        }
        self._commits.append(state)
        self._state = state

    def superseded_folders(self) -> list[str]:
        """List the partition directories of earlier versions, which can be deleted once no reader uses them."""
        active_dirs = {
            f"{folder}/{_SLICE}={slice_id}"
            for slice_id, folder in self._state["folders"].items()
        }
        names = files.list_names(self.spark, f"{self.path}/data")
        # A directory with a higher version number may belong to a commit that is still in progress.
        version_dirs = [
            f"data/{name}"
            for name in names
            if int(name.split("-")[0]) <= self._state["version"]
        ]
        partition_dirs = [
            f"{folder}/{name}"
            for folder in version_dirs
            for name in self._slices_in(folder)
        ]
        return [
            f"{self.path}/{folder}"
            for folder in partition_dirs
            if folder not in active_dirs
        ]

    def _slices_in(self, folder: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, f"{self.path}/{folder}")
            if name.startswith(_SLICE)
        ]
