"""Read a directory tree of CSV files as a single typed table.

Tasks first list the files and read each header. All files are then read by position in a single scan with
Spark's native CSV reader, so large files are split across tasks and only the fields a query uses are parsed.
A join with the per-file layouts maps field positions to column names.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions import fields
from skyledger.functions.names import quoted
from skyledger.functions.packing import pack_columns_expr
from skyledger.operators.sampling import DEFAULT_SEED, validate_fraction
from skyledger.schema import FILE_PATH, LINE_BYTES, LINE_NO, STAGE_TYPES
from skyledger.sources import files
from skyledger.sources.csv_batches import EXAMPLES, unpack_fields_by_name
from skyledger.sources.csv_files import PLACE, CsvFiles, NoCsvFilesError
from skyledger.sources.csv_layouts import (
    HEADER,
    LAYOUT,
    CsvError,
    Dialect,
    Layouts,
    collect_distinct_headers,
    layout_key,
    positional_schema,
)
from skyledger.sources.listing import BLOCK
from skyledger.sources.store import DataSize
from skyledger.workspace import (
    checkpoint,
    new_scratch_path,
    observe,
    materialize_with_metrics,
)

_SAMPLE_VALUE = "ticket"
_BITMAP_BYTES = 4096


@dataclass(frozen=True)
class StagedCsv:
    """Sampled ``records`` staged as Parquet, their ``volume``, and the declared columns ``absent`` from every file."""

    records: DataFrame
    volume: DataSize
    absent: list[str]


def read_csv(
    spark: SparkSession,
    source: str,
    *,
    fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
    infer_types: bool = False,
    with_path: bool = False,
    dialect: Dialect = Dialect(),
    types: Mapping[str, str] = STAGE_TYPES,
    only_files: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read every ``*.csv`` file under ``source``, including hidden ones. ``source`` may be a single file.

    Fields are matched by name using each file's header. Empty, missing and unparsable fields become null, extra
    fields are ignored, and blank lines are skipped. The counts of files read and skipped are logged.

    :param fraction: the probability that each record is sampled.
    :param infer_types: cast columns not in ``types`` to the narrowest type that fits all records, sampled
        or not, instead of keeping them as strings. The files are then read eagerly; see :func:`stage_csv`.
    :param with_path: add each record's ``file_path``, relative to ``source``.
    :param only_files: read only the files at these relative paths.
    :raises NoCsvFilesError: if there is nothing to read.
    :raises CsvError: if the files cannot be opened.
    """
    found = CsvFiles(spark, source, only_files)
    if infer_types:
        options = {
            "fraction": fraction,
            "seed": seed,
            "with_path": with_path,
            "dialect": dialect,
            "types": types,
        }
        return stage_csv(found, new_scratch_path(spark, "records"), **options).records
    with _wrap_read_errors(found):
        records_df, layouts = _read_records(found, dialect, fraction, seed)
        extra_cols = [FILE_PATH] * with_path
        return records_df.filter(_is_sampled(fraction)).selectExpr(
            *extra_cols, *layouts.columns(types, extra_cols)
        )


def stage_csv(
    found: CsvFiles,
    staging_dir: str,
    *,
    fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
    infer_types: bool = True,
    with_path: bool = False,
    dialect: Dialect = Dialect(),
    types: Mapping[str, str] = STAGE_TYPES,
) -> StagedCsv:
    """Parse the files once and write the sampled records to a new ``staging_dir``. See :func:`read_csv` for options.

    A column's type is only known after the last record, so fields are staged as strings and cast on read.
    During the write, every record, sampled or not, excludes the types its values are incompatible with. This is
    idempotent, and the row count comes from committed output files, so task retries affect neither the inferred
    types nor the count.
    """
    spark = found.spark
    extra_cols = [FILE_PATH] * with_path
    with _wrap_read_errors(found):
        records_df, layouts = _read_records(found, dialect, fraction, seed, as_one=True)
        cols_to_infer = set(layouts.names) - set(types) if infer_types else ()
        records_df = unpack_fields_by_name(
            records_df, layouts, _is_sampled(fraction), extra_cols, cols_to_infer
        )
        # One mask byte per column, with one bit per excluded type. Bitmaps have a fixed size, so aggregate in chunks.
        masks = F.array_join(
            F.expr(
                f"transform({EXAMPLES}, texts -> {fields.excluded_types_mask('texts')})"
            ),
            "",
        )
        starts = range(1, len(layouts.names) + 1, _BITMAP_BYTES)
        merged_masks = F.concat(
            *(
                F.bitmap_or_agg(masks.cast("binary").substr(start, _BITMAP_BYTES))
                for start in starts
            )
        )
        if infer_types:
            records_df, observation = observe(records_df, misfits=merged_masks)
        # Writing the all-null column is cheaper than copying every row to drop it.
        sampled_df = records_df.filter(F.isnull(EXAMPLES))
        sampled_df.write.parquet(staging_dir)
        staged_df = spark.read.schema(sampled_df.schema).parquet(
            files.literal(staging_dir)
        )
        data_size = DataSize(
            staged_df.count(), files.get_size_bytes(spark, staging_dir)
        )

    inferred_types = (
        dict(zip(layouts.names, map(fields.type_left, observation.get["misfits"])))
        if infer_types
        else {}
    )
    indices = {name: index for index, name in enumerate(layouts.names)}

    def build_cast(name: str) -> str:
        text_expr = f"text_{indices[name]}" if name in indices else "string(NULL)"
        if name in types:
            return fields.strict_cast_expr(text_expr, types[name])
        return f"try_cast({text_expr} AS {inferred_types.get(name, 'string')})"

    exprs = (
        f"{build_cast(name)} AS {quoted(alias)}"
        for name, alias in layouts.column_names(types, extra_cols).items()
    )
    return StagedCsv(
        staged_df.selectExpr(*extra_cols, *exprs),
        data_size,
        [name for name in types if name not in indices],
    )


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the CSV files under ``source`` as ``file_path``, ``line_no`` and ``line_bytes``, for auditing.

    A task reading one block of a file does not know how many lines precede it. Lines are therefore materialized
    with their position in the block, then offset by the line counts of the preceding blocks.
    """
    lines = materialize_with_metrics(CsvFiles(spark, source).lines())
    if not lines.count:
        raise NoCsvFilesError(source)
    cumulative_lines = F.sum("lines").over(Window.partitionBy(FILE_PATH).orderBy(BLOCK))
    block_offsets = checkpoint(
        lines.rows.groupBy(FILE_PATH, BLOCK)
        .agg(F.count("*").alias("lines"), F.max(PLACE).alias("last_place"))
        .select(
            FILE_PATH, BLOCK, (cumulative_lines - F.col("last_place")).alias("shift")
        )
    )
    joined_df = lines.rows.join(block_offsets.as_lookup(), [FILE_PATH, BLOCK])
    return joined_df.select(
        FILE_PATH, (F.col(PLACE) + F.col("shift")).alias(LINE_NO), LINE_BYTES
    )


@contextmanager
def _wrap_read_errors(found: CsvFiles) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise CsvError(
            f"Could not read the CSV files at {found.source}: {error}"
        ) from error


def _read_records(
    found: CsvFiles, dialect: Dialect, fraction: float, seed: int, as_one: bool = False
) -> tuple[DataFrame, Layouts]:
    """Return every record's ``file_path``, ``slots`` and positional fields, along with the layouts.

    With ``as_one``, the fields are packed into a single column and records carry the ``layout`` key instead of
    ``slots``. Prefer this when no columns will be pruned.
    """
    validate_fraction(fraction)
    headers = found.headers()
    non_empty_headers_df = headers.rows.filter(F.length(HEADER) > 0)
    layouts = Layouts(collect_distinct_headers(non_empty_headers_df), dialect)
    if not layouts.layouts:
        raise NoCsvFilesError(found.source)

    # With one extra, unused field, the parser pads short records with nulls without throwing an exception for each.
    schema = positional_schema(layouts.width + 1)
    visible_df = found.scan(
        "csv",
        schema,
        header=True,
        encoding=dialect.encoding,
        **dialect.parser_options(),
    )
    # Sample values depend on a record's position in the input, not on a shuffle, so task retries are deterministic.
    inputs = [(visible_df, F.rand(seed))]
    if (hidden_df := found.hidden_lines(records_only=True)) is not None:
        inputs.append(
            (
                layouts.split(hidden_df),
                F.xxhash64(F.lit(seed), FILE_PATH, BLOCK, PLACE) / 2.0**64 + 0.5,
            )
        )
    exprs = [
        FILE_PATH,
        *([pack_columns_expr(layouts.fields)] if as_one else layouts.fields),
        *[_SAMPLE_VALUE] * (fraction < 1),
    ]
    records_df, *other_dfs = (
        df.withColumn(_SAMPLE_VALUE, sample_value).selectExpr(*exprs)
        for df, sample_value in inputs
    )
    records_df = records_df.union(*other_dfs) if other_dfs else records_df

    file_layouts_df = non_empty_headers_df.select(
        FILE_PATH, layout_key(HEADER).alias(LAYOUT)
    )
    # The lookup size is estimated from the headers: each slot takes four bytes, versus at least one in the header.
    file_layouts_df, size_factor = (
        (file_layouts_df, 1) if as_one else (layouts.with_slots(file_layouts_df), 5)
    )
    return (
        records_df.join(headers.as_lookup(file_layouts_df, size_factor), FILE_PATH),
        layouts,
    )


def _is_sampled(fraction: float) -> Column:
    return F.col(_SAMPLE_VALUE) < fraction if fraction < 1 else F.lit(True)
