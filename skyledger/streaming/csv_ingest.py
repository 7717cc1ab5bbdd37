"""Incremental ingestion of CSV files as they arrive in a directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.preparation.cleaning import clean
from skyledger.schema import FILE_PATH, STAGE_TYPES
from skyledger.sources import files, tables
from skyledger.sources.csv_files import NoCsvFilesError
from skyledger.sources.csv_folder import read_csv
from skyledger.sources.csv_layouts import CSV_EXTENSION, Dialect
from skyledger.streaming import job
from skyledger.streaming.arrivals import arrivals

log = logging.getLogger(__name__)


class CsvIngest:
    """Appends the cleaned records of each new CSV file, with its ``file_path``, to ``folder/stages`` exactly once."""

    def __init__(self, spark: SparkSession, folder: str, dialect: Dialect = Dialect()):
        self.spark = spark
        self.folder = folder
        self.table = f"{folder}/stages"
        self.dialect = dialect

    def start(
        self, input_dir: str, every: str | None = None, files_per_batch: int = 1_000
    ) -> StreamingQuery:
        """Watch ``input_dir`` recursively for CSV files, regardless of their name or age.

        Files must appear atomically, for example through a rename; a file that is still being written must not
        end in ``.csv``. A stream has a fixed schema but the files do not, so the stream carries only their paths.
        Files are parsed by header, at most ``files_per_batch`` at a time and in parallel within each file.
        """

        def process_batch(deliveries_df: DataFrame, _: int) -> None:
            for delivery_id, paths in deliveries_df.toLocalIterator():
                self.apply_batch(input_dir, paths, delivery_id)

        stream_df = arrivals(
            self.spark,
            input_dir,
            f"{self.folder}/arrivals",
            CSV_EXTENSION,
            files_per_batch,
        )
        writer = stream_df.writeStream.foreachBatch(process_batch)
        if not every and job.was_interrupted(self.spark, self.folder):
            # Spark catches up on this source in a single batch, which would only replay the interrupted one.
            job.start(writer, self.folder, every).awaitTermination()
        return job.start(writer, self.folder, every)

    def apply_batch(self, input_dir: str, paths: list[str], batch_id: int) -> None:
        """Load ``paths``, relative to ``input_dir``, as one batch. Skip the batch if it is already loaded."""
        if files.exists(self.spark, job.batch_partition_path(self.table, batch_id)):
            return
        try:
            raw_df = read_csv(
                self.spark,
                input_dir,
                only_files=paths,
                with_path=True,
                dialect=self.dialect,
            )
        except NoCsvFilesError:
            log.info("Batch %d has only empty files", batch_id)
            return
        job.append_batch_idempotently(clean(raw_df), self.table, batch_id)

    def read(self) -> DataFrame:
        """Return the stages ingested so far, with the merged schema of all files."""
        if not any(
            name.startswith(job.BATCH)
            for name in files.list_names(self.spark, self.table)
        ):
            return tables.create_empty_table(
                self.spark, {FILE_PATH: "string"} | STAGE_TYPES
            )
        return self.spark.read.parquet(
            files.literal(self.table), mergeSchema=True
        ).drop(job.BATCH)
