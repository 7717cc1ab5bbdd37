"""Inventory of a source folder: the files a load would read or skip, and the records duplicated across files.

Deliveries get copied, renamed and resent, and a load counts every copy. Pairwise file comparison would be
quadratic, so each distinct record is instead indexed by the smallest path that contains it. Every other file with
that record is matched to that path, which in turn is matched to the smallest of them. The report needs no other pairs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import FILE_PATH, LINE_BYTES
from skyledger.sources.csv_files import PLACE, CsvFiles, has_content, is_csv
from skyledger.sources.listing import BLOCK
from skyledger.workspace import (
    checkpoint,
    materialize_to_parquet,
    materialize_with_metrics,
)

_COUNT_COLUMNS = ["lines", "content_bytes", "records", "shared_records"]
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class Inventory:
    """A report with one row per file, and the counts of files that a load reads and skips."""

    files: DataFrame
    read: int
    skipped: int


def build_inventory(spark: SparkSession, source_dir: str) -> Inventory:
    """Report on every file under ``source_dir``, using the loader's file listing and a single pass over the data.

    ``is_read`` indicates whether a load reads the file. ``lines`` and ``content_bytes`` cover all its lines,
    excluding line terminators and any byte order mark. For files that are read, ``records`` counts the non-blank
    lines after the header. ``shared_records`` counts those that are byte-identical to a record in another read file,
    regardless of headers, and ``shared_with`` is the smallest path of such a file. All counts are 0 for an empty file.

    Lines are shuffled as 128-bit digests after map-side aggregation, so neither a huge file nor a heavily
    duplicated record causes skew.
    """
    csv_files = CsvFiles(spark, source_dir)
    digest = F.when(
        is_csv() & has_content(),
        F.unhex(F.sha2(LINE_BYTES, 256)).substr(1, _DIGEST_BYTES),
    )
    distinct_lines_df = materialize_to_parquet(
        csv_files.lines(every_file=True)
        .groupBy(FILE_PATH, digest.alias("digest"))
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.length(LINE_BYTES)).alias("content_bytes"),
            F.min(F.when(F.col(BLOCK) == 0, F.col(PLACE))).alias("earliest"),
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("lines", "content_bytes"))
    file_stats = checkpoint(
        distinct_lines_df.groupBy(FILE_PATH).agg(
            *sum_exprs, F.min("earliest").alias("header")
        )
    )

    is_header = F.col("earliest").eqNullSafe(F.col("header")).cast("long")
    records = (
        distinct_lines_df.filter(F.isnotnull("digest"))
        .join(
            file_stats.as_lookup(file_stats.rows.select(FILE_PATH, "header")), FILE_PATH
        )
        .select(FILE_PATH, "digest", (F.col("lines") - is_header).alias("copies"))
        .filter("copies > 0")
    )
    report_df = csv_files.listing.rows.join(file_stats.rows, FILE_PATH, "left").join(
        _summarize_shared_records(records), FILE_PATH, "left"
    )
    report_df = report_df.select(
        FILE_PATH, is_csv().alias("is_read"), *_COUNT_COLUMNS, "shared_with"
    ).fillna(0, _COUNT_COLUMNS)
    return Inventory(report_df, csv_files.read, csv_files.skipped)


def _summarize_shared_records(records: DataFrame) -> DataFrame:
    """Aggregate per-record ``copies`` into each file's record count, shared record count and smallest matching path."""
    files_per_digest_df = records.groupBy("digest").agg(
        F.min(FILE_PATH).alias("first"), F.count("*").alias("files")
    )
    duplicate_index = materialize_with_metrics(
        files_per_digest_df.filter("files > 1").drop("files")
    )
    file_path = F.col(FILE_PATH)
    first_path = F.col("first")
    copies = F.col("copies")
    shared_copies = F.when(F.isnotnull(first_path), copies).otherwise(0)
    # Emit a row for this file and, unless it is the record's first path, a reverse link from that path to this file.
    matched_path = F.nullif(first_path, file_path)
    zero = F.lit(0).cast("long")
    stacked = F.stack(
        F.lit(2),
        *(file_path, copies, shared_copies, matched_path),
        *(matched_path, zero, zero, file_path)
    )
    return (
        records.join(duplicate_index.as_lookup(), "digest", "left")
        .select(stacked.alias(FILE_PATH, "records", "shared", "partner"))
        .filter(F.isnotnull(FILE_PATH))
        .groupBy(FILE_PATH)
        .agg(
            F.sum("records").alias("records"),
            F.sum("shared").alias("shared_records"),
            F.min("partner").alias("shared_with"),
        )
    )
