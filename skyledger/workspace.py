"""Materialize intermediate results so they survive executor loss, and plan queries from their measured size.

Results are written to the shared directory set in ``spark.checkpoint.dir``. They may be read lazily
long after they were written, so this module never deletes them: set a retention policy on the directory.
"""

import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.names import quoted

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 128 << 20

# Up to this size, the overhead of a shuffle outweighs the gain in parallelism.
SMALL_BYTES = 8 << 20

# Estimated hash table overhead per row and per field, excluding variable-length data.
_ROW_BYTES = 32
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame with its row count, estimated size and any additional ``metrics``.

    ``parts`` keeps the stored partitioning. Use it for transformations that explode rows or are
    expensive per row, since input size does not predict their cost.
    """

    parts: DataFrame
    count: int
    size_bytes: int
    metrics: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        """The data for work that scales with input size, coalesced to one partition if small to avoid shuffles."""
        return self.parts.coalesce(1) if self.is_small else self.parts

    @property
    def is_small(self) -> bool:
        """Whether the data is small enough to read as a single partition, as adaptive query execution (AQE) would."""
        return self.size_bytes <= SMALL_BYTES

    def as_lookup(
        self, derived_df: DataFrame | None = None, growth: float = 1
    ) -> DataFrame:
        """Return the data, or a ``derived_df`` at most ``growth`` times its size, with a broadcast hint if it fits.

        Spark cannot estimate the size of an aggregate, and would shuffle the large side of a join before
        learning it. Above the broadcast limit the join stays a shuffle join, where AQE handles skewed keys.
        """
        lookup_df = self.rows if derived_df is None else derived_df
        return (
            F.broadcast(lookup_df)
            if self.size_bytes * growth <= BROADCAST_LIMIT_BYTES
            else lookup_df
        )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or urlparse(configured_dir).path.rstrip("/") + "/" in current_dir
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, **metrics: Column) -> Stored:
    """Checkpoint ``df`` so that downstream consumers see the same rows without recomputing them.

    The aggregates in ``metrics`` are computed in the same pass.
    """
    get_shared_folder(df.sparkSession)
    observed_df, observation = observe(df, **_size_metrics(df), **metrics)
    return _build_stored(observed_df.checkpoint(), observation.get)


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> Stored:
    """Like :func:`checkpoint`, but materialize to Parquet.

    Use this for wide rows and iterative self-joins: a checkpoint inherits Spark's size estimate,
    which every self-join squares, whereas a Parquet table resets the estimate to its actual size.
    """
    observed_df, observation = observe(df, **_size_metrics(df), **metrics)
    return _build_stored(materialize_to_parquet(observed_df), observation.get)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, without the overhead of collecting metrics."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def _size_metrics(df: DataFrame) -> dict[str, Column]:
    size_exprs = [f"{_ROW_BYTES + _FIELD_BYTES * len(df.dtypes)}L"]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif "<" in data_type:
            size_exprs.append(
                f"coalesce(octet_length(CAST({quoted(name)} AS string)), 0)"
            )
    return {
        "count": F.expr("count(*)"),
        "size_bytes": F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)"),
    }


def _build_stored(rows: DataFrame, observed_metrics: dict[str, Any]) -> Stored:
    metrics = dict(observed_metrics)
    count = metrics.pop("count")
    size_bytes = metrics.pop("size_bytes")
    return Stored(rows, count, size_bytes, metrics)
