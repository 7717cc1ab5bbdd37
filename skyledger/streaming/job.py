"""Shared helpers for the Structured Streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources import files, swap

BATCH = "batch_no"
STREAM_SOURCE = "stream"


def start(writer: DataStreamWriter, job_dir: str, every: str | None) -> StreamingQuery:
    """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{job_dir}/progress").start()


def was_interrupted(spark: SparkSession, job_dir: str) -> bool:
    """Return whether the job's last run left an uncommitted micro-batch."""
    offsets, commits = (
        files.list_names(spark, f"{job_dir}/progress/{log}")
        for log in ("offsets", "commits")
    )
    return max(filter(str.isdigit, offsets), key=int, default=None) not in [
        *commits,
        None,
    ]


def batch_partition_path(table_path: str, batch_id: int) -> str:
    """Return the path of a micro-batch's partition in an append-only table."""
    return f"{table_path}/{BATCH}={batch_id}"


def append_batch_idempotently(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Atomically write ``df`` to the batch's partition. Skip the write if it already exists, as on a replay."""
    spark = df.sparkSession
    partition_path = batch_partition_path(table_path, batch_id)
    if not files.exists(spark, partition_path):
        with swap.draft(spark, partition_path) as staging:
            df.write.parquet(staging.content)
            staging.replace_all()
