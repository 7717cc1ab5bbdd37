"""Crash-safe directory updates using renames: an interruption leaves either the old or the new content intact.

New content is written and validated in a sibling staging directory (*draft*). Renaming it to *pending* is the commit
point. The outgoing entries then move into the pending directory, a marker file records that this step is done, and
the incoming entries move to the target. Before the marker exists, the target plus the outgoing entries form the old
content; afterwards, the target plus the incoming entries form the new. The next writer first completes any
interrupted swap.

Replaced content is retained in a separate sibling directory. Only one writer per directory is supported at a
time, and the file system must provide atomic renames, as HDFS and mounted file systems do.
"""

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from skyledger.sources import files

_DRAFT = "draft"
_PENDING = "pending"
_REPLACED = "replaced"
_INCOMING, _OUTGOING = "incoming", "outgoing"
_PLAN, _MARK = "plan.json", "moved-out.json"


@dataclass(frozen=True)
class StagedChange:
    """An uncommitted change to the directory ``path``, not yet visible to readers."""

    spark: SparkSession
    path: str
    folder: str

    @property
    def content(self) -> str:
        """The staging path to write new content to."""
        return f"{self.folder}/{_INCOMING}"

    def replace_all(self) -> None:
        """Replace the whole directory with the staged content. Takes a few renames, regardless of the file count."""
        if files.exists(self.spark, self.path):
            self.exchange([""], [""])
        else:
            files.move(self.spark, {self.content: self.path})

    def exchange(self, outgoing: Sequence[str], incoming: Sequence[str]) -> None:
        """Move the ``outgoing`` entries out, then the staged ``incoming`` entries in, by relative path and in order."""
        files.write_record(
            self.spark,
            f"{self.folder}/{_PLAN}",
            {_OUTGOING: [*outgoing], _INCOMING: [*incoming]},
        )
        files.move(
            self.spark, {self.folder: _sibling_path(self.spark, self.path, _PENDING)}
        )
        complete_pending_swap(self.spark, self.path)


@contextmanager
def draft(spark: SparkSession, path: str) -> Iterator[StagedChange]:
    """Stage a change to the directory ``path``. Uncommitted changes are discarded on exit."""
    complete_pending_swap(spark, path)
    with files.own_folder(spark, _sibling_path(spark, path, _DRAFT)) as staging_dir:
        yield StagedChange(spark, files.qualify_path(spark, path), staging_dir)


def complete_pending_swap(spark: SparkSession, path: str) -> None:
    """Run the remaining steps of a committed swap, if one is pending."""
    path, pending_dir = files.qualify_path(spark, path), _sibling_path(
        spark, path, _PENDING
    )
    plan = files.read_record(spark, f"{pending_dir}/{_PLAN}")
    if plan is None:
        return
    if not files.exists(spark, f"{pending_dir}/{_MARK}"):
        files.move(
            spark,
            {
                f"{path}/{name}": f"{pending_dir}/{_OUTGOING}/{name}"
                for name in plan[_OUTGOING]
            },
        )
        files.write_record(
            spark, f"{pending_dir}/{_MARK}", {"entries": len(plan[_OUTGOING])}
        )
    files.move(
        spark,
        {
            f"{pending_dir}/{_INCOMING}/{name}": f"{path}/{name}"
            for name in plan[_INCOMING]
        },
    )
    timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    files.move(
        spark,
        {
            pending_dir: _sibling_path(
                spark, path, f"{_REPLACED}-{timestamp}-{uuid.uuid4().hex[:8]}"
            )
        },
    )


def resolve_content_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the directories that hold the content of ``path``: only ``path`` itself, unless a swap is pending."""
    pending_dir = _sibling_path(spark, path, _PENDING)
    folders = [str(path)]
    if files.exists(spark, pending_dir):
        folders.append(
            f"{pending_dir}/{_INCOMING if files.exists(spark, f'{pending_dir}/{_MARK}') else _OUTGOING}"
        )
    return [folder for folder in folders if files.exists(spark, folder)]


def list_stale_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories with replaced content of ``path``, and staging directories orphaned by killed jobs.

    No reader or writer needs them. The owner may keep them or delete them while no job is writing.
    """
    parent, _, prefix = _sibling_path(spark, path, "").rpartition("/")
    stale_prefixes = f"{prefix}{_DRAFT}-", f"{prefix}{_REPLACED}-"
    return [
        f"{parent}/{name}"
        for name in files.list_names(spark, parent)
        if name.startswith(stale_prefixes)
    ]


def _sibling_path(spark: SparkSession, path: str, suffix: str) -> str:
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    return f"{parent}/.{name}.{suffix}"
