"""Streaming deduplication of redelivered stages into a cleaned table."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.names import quoted
from skyledger.preparation.cleaning import fill_measures, filter_commercial
from skyledger.streaming import job

_DIGEST = "row_digest"
_FULL_PRECISION_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class DeduplicatedStages:
    """Deduplicates on all columns and keeps the first occurrence, however far apart the duplicates arrive.

    State must never expire, so there is no watermark and Spark keeps one entry per distinct row. To limit
    state size, each entry is a 32-byte digest; on a cluster, use the RocksDB state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = f"{folder}/stages"

    def start(self, stages_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw stages. Rows are deduplicated before their measures are filled."""
        hashed_df = filter_commercial(stages_df).withColumn(
            _DIGEST, _row_digest(stages_df)
        )
        deduplicated_df = (
            _deduplicate_within_partitions(hashed_df)
            .dropDuplicates([_DIGEST])
            .drop(_DIGEST)
        )
        writer = (
            fill_measures(deduplicated_df)
            .writeStream.format("parquet")
            .option("path", self.table)
        )
        return job.start(writer, self.folder, every)

    def read(self) -> DataFrame:
        """Return the deduplicated rows written so far. Spark's file sink exposes only committed batches."""
        return self.spark.read.parquet(self.table)


def _row_digest(df: DataFrame) -> Column:
    """Return the SHA-256 of each row's JSON, which distinguishes null, NaN and "". Adding 0 normalizes -0.0 to 0.0."""
    field_exprs = (
        (
            f"{quoted(name)} + 0 AS {quoted(name)}"
            if data_type in ("double", "float")
            else quoted(name)
        )
        for name, data_type in df.dtypes
    )
    return F.unhex(
        F.sha2(
            F.to_json(
                F.expr(f"struct({', '.join(field_exprs)})"),
                _FULL_PRECISION_JSON_OPTIONS,
            ),
            256,
        )
    )


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Drop duplicates map-side, within each Arrow batch of a partition.

    Streaming deduplication has no partial aggregation before its shuffle, so it would send every copy of a
    heavily duplicated row to one task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column(_DIGEST)
            yield batch.take(pc.index_in(pc.unique(digests), digests))

    return df.mapInArrow(deduplicate_batches, df.schema)
