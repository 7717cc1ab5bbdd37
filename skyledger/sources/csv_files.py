"""CSV file discovery, with an Arrow fallback for files that Spark's readers ignore.

Spark treats files and directories whose names start with ``_`` or ``.`` as metadata and silently skips them.
In a raw data delivery they are ordinary data files. Tasks read these *hidden* files through Arrow in blocks,
so large files are split across tasks just as they would be by Spark.
"""

import io
import logging
import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import FILE_PATH, LINE_BYTES
from skyledger.sources import files, listing, task_files
from skyledger.sources.csv_layouts import CSV_EXTENSION, HEADER, CsvError
from skyledger.sources.listing import BLOCK, PATH, SIZE
from skyledger.workspace import Stored, checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

PLACE = "place"

# Matches paths that Spark skips, and extensions that it would decompress instead of reading as raw bytes.
_IGNORED_PATH_PATTERN = (
    r"(^|/)[_.]|\._COPYING_(/|$)|(?i:\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd))$"
)

# As in Spark's CSV reader, a line is blank unless it contains a byte greater than 0x20 (space).
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_HIDDEN_BLOCK_BYTES = 32 << 20
_FILES_PER_TASK = 256


class NoCsvFilesError(FileNotFoundError):
    """Raised when the source contains no CSV file with a header."""

    def __init__(self, source: str):
        super().__init__(f"No {CSV_EXTENSION} file with a header at {source}")


def is_csv() -> Column:
    """Return a predicate that is true when ``file_path`` has the CSV extension."""
    return F.col(FILE_PATH).endswith(CSV_EXTENSION)


def has_content() -> Column:
    """Return a predicate that is true when ``line_bytes`` is not blank."""
    return F.decode(LINE_BYTES, "iso-8859-1").rlike(_NON_BLANK_PATTERN)


class CsvFiles:
    """A ``listing`` of all files (or ``only_files``) under ``source``, with counts of files read and skipped."""

    def __init__(
        self, spark: SparkSession, source: str, only_files: Sequence[str] | None = None
    ):
        if only_files is None and not files.exists(spark, source):
            raise NoCsvFilesError(source)
        self.spark, self.source = spark, source
        self._roots = (
            [source]
            if only_files is None
            else [f"{source}/{name}" for name in only_files]
        )
        is_hidden = F.col(FILE_PATH).rlike(_IGNORED_PATH_PATTERN)
        try:
            self.listing = listing.list_files(
                spark,
                source,
                only_files,
                read=F.count_if(is_csv()),
                hidden=F.count_if(is_hidden),
                hidden_bytes=F.sum(F.when(is_hidden, F.col(SIZE))),
                hidden_csv=F.min(F.when(is_hidden & is_csv(), F.col(PATH))),
            )
        except (PySparkException, Py4JJavaError) as error:
            raise CsvError(
                f"Could not read the CSV files at {source}: {error}"
            ) from error
        self.read = self.listing.metrics["read"]
        self.skipped = self.listing.count - self.read
        log.info(
            "Reading %d CSV files at %s and skipping %d other files",
            self.read,
            source,
            self.skipped,
        )

    def listed(self) -> DataFrame:
        """Return the listing filtered to CSV files."""
        return self.listing.rows.filter(is_csv())

    def scan(
        self,
        file_format: str,
        schema: str | None,
        every_file: bool = False,
        **options: str | bool,
    ) -> DataFrame:
        """Read the non-hidden CSV files, or all non-hidden files if ``every_file``, and add ``file_path``."""
        reader = self.spark.read.options(recursiveFileLookup=True, **options)
        reader = (
            reader
            if every_file
            else reader.option("pathGlobFilter", f"*{CSV_EXTENSION}")
        )
        df = reader.load(list(map(files.literal, self._roots)), file_format, schema)
        df = df.withColumn(FILE_PATH, listing.relative_path(self.spark, self.source))
        # Spark's built-in hidden file filter does not exclude names like ``_a=1``.
        return (
            df.filter(~F.col(FILE_PATH).rlike(_IGNORED_PATH_PATTERN))
            if self._has_hidden(every_file)
            else df
        )

    def lines(self, every_file: bool = False) -> DataFrame:
        """Return one row per line of the CSV files, or of all files if ``every_file``.

        Each row has ``file_path``, ``line_bytes``, its ``block`` offset and ``place``, its order within the block.
        """
        visible_df = self._visible_lines(every_file)
        hidden_df = self.hidden_lines(every_file=every_file)
        return visible_df if hidden_df is None else visible_df.unionByName(hidden_df)

    def hidden_lines(
        self, records_only: bool = False, every_file: bool = False
    ) -> DataFrame | None:
        """Return the :meth:`lines` of the hidden files, or ``None`` if there are no hidden files.

        If ``records_only`` is set, headers and blank lines are dropped.
        """
        if not self._has_hidden(every_file):
            return None
        block_size = min(
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
            _HIDDEN_BLOCK_BYTES,
        )

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_pylist()):
                start = block[BLOCK]
                lines = _read_lines_in_range(block[PATH], start, start + block_size)
                if records_only:
                    lines = [
                        line
                        for line in lines
                        if re.search(_NON_BLANK_PATTERN.encode(), line)
                    ][start == 0 :]
                if lines:
                    columns = [
                        [block[FILE_PATH]] * len(lines),
                        lines,
                        [start] * len(lines),
                        range(len(lines)),
                    ]
                    yield pa.record_batch(
                        list(map(pa.array, columns)),
                        names=[FILE_PATH, LINE_BYTES, BLOCK, PLACE],
                    )

        hidden_df = (self.listing.rows if every_file else self.listed()).filter(
            F.col(FILE_PATH).rlike(_IGNORED_PATH_PATTERN)
        )
        num_tasks = (
            self.listing.metrics["hidden_bytes"] // block_size
            + self.listing.metrics["hidden"] // _FILES_PER_TASK
        )
        blocks_df = listing.split_into_blocks(hidden_df, block_size, num_tasks)
        return blocks_df.mapInArrow(
            read_blocks,
            f"{FILE_PATH} string, {LINE_BYTES} binary, {BLOCK} long, {PLACE} long",
        )

    def headers(self) -> Stored:
        """Return each file's ``file_path`` and its first non-blank line as ``header`` (empty if it has none).

        Tasks read only the start of each file. Falls back to a Spark scan if Arrow cannot open the files.
        """
        num_tasks = self.read // _FILES_PER_TASK
        files_df = (
            self.listed().repartition(num_tasks, FILE_PATH)
            if num_tasks > 1
            else self.listed()
        )
        arrow_headers = checkpoint(
            _peeked(files_df), unread=F.count_if(F.isnull(HEADER))
        )
        if not arrow_headers.metrics["unread"]:
            return arrow_headers
        if example_path := self.listing.metrics["hidden_csv"]:
            raise CsvError(
                f"Neither Spark nor Arrow can open hidden files such as {example_path}"
            )
        first_blocks_df = self._visible_lines().filter(
            (F.col(BLOCK) == 0) & has_content()
        )
        return checkpoint(
            first_blocks_df.groupBy(FILE_PATH).agg(
                F.min_by(LINE_BYTES, PLACE).alias(HEADER)
            )
        )

    def _has_hidden(self, every_file: bool = False) -> bool:
        return bool(self.listing.metrics["hidden" if every_file else "hidden_csv"])

    def _visible_lines(self, every_file: bool = False) -> DataFrame:
        return self.scan("text", None, every_file).selectExpr(
            FILE_PATH,
            f"CAST(value AS binary) AS {LINE_BYTES}",
            f"_metadata.file_block_start AS {BLOCK}",
            f"monotonically_increasing_id() AS {PLACE}",
        )


def _peeked(listed: DataFrame) -> DataFrame:
    """Read each file's first non-blank line: empty if it has none, null if Arrow cannot open the file."""

    def read_header(path: str) -> bytes | None:
        try:
            with io.TextIOWrapper(
                task_files.open_input_file(path), encoding="iso-8859-1"
            ) as stream:
                lines = (
                    line.rstrip("\n")
                    .encode("iso-8859-1")
                    .removeprefix(_BYTE_ORDER_MARK)
                    for line in stream
                )
                return next(
                    (
                        line
                        for line in lines
                        if re.search(_NON_BLANK_PATTERN.encode(), line)
                    ),
                    b"",
                )
        except (OSError, pa.ArrowException):
            return None

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = pa.array(
                list(map(read_header, batch[PATH].to_pylist())), pa.binary()
            )
            yield pa.record_batch({FILE_PATH: batch[FILE_PATH], HEADER: headers})

    return listed.mapInArrow(read_headers, f"{FILE_PATH} string, {HEADER} binary")


def _read_lines_in_range(path: str, start: int, stop: int) -> list[bytes]:
    """Return the lines that start in a byte range, reading past ``stop`` to complete the last one."""
    with task_files.open_input_file(path) as file:
        file.seek(max(start - 1, 0))
        data = file.read(stop - file.tell())
        while not data.endswith((b"\n", b"\r")) and (chunk := file.read(1 << 16)):
            data += re.match(rb"[^\r\n]*[\r\n]?", chunk)[0]
    return (
        data.splitlines()[1:]
        if start
        else data.removeprefix(_BYTE_ORDER_MARK).splitlines()
    )
