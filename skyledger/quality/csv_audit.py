"""Checks on raw CSV files, run before or instead of the permissive load.

The input is a DataFrame of lines (``file_path``, ``line_no``, ``line_bytes``) from an archive or from a folder
read by :func:`skyledger.sources.csv_folder.read_lines`. A file's lowest-numbered line is its header and its other
non-empty lines are its records. Headers are joined to the lines, so a file can be split across tasks.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.fields import full_match_expr
from skyledger.operators.contingency import compute_dependency_stats
from skyledger.schema import (
    ANALYSIS_COLUMNS,
    CARGO,
    FILE_PATH,
    LINE_BYTES,
    LINE_NO,
    MONTH,
    PASSENGERS,
    STAGE_TYPES,
    YEAR,
)
from skyledger.sources.csv_layouts import (
    CSV_EXTENSION,
    HEADER,
    LAYOUT,
    SLOTS,
    Dialect,
    Layouts,
    collect_distinct_headers,
    layout_key,
)
from skyledger.sources.store import write_with_quarantine
from skyledger.workspace import Stored, checkpoint, observe

log = logging.getLogger(__name__)

REASON = "reason"

# Required formats for the numeric columns that analyses depend on.
_STRICT_NUMBER_PATTERNS = {CARGO: r"-?[0-9]++(\.[0-9]++)?"} | dict.fromkeys(
    (PASSENGERS, YEAR, MONTH), r"-?[0-9]++(\.0++)?"
)
_QUOTED_FIELD_TAIL_PATTERN = r'(?:[^"]++|"")*+"'

# Lines compress so well that a scan may leave most cores idle. Repartition inputs below this many lines per core.
_LINES_PER_TASK = 100_000


@dataclass(frozen=True)
class StrictLoadResult:
    """The persisted output of :func:`load_strict`. Every record is in exactly one of the two tables."""

    accepted: DataFrame
    quarantined: DataFrame
    accepted_records: int
    quarantined_records: int


def check_headers(
    lines: DataFrame,
    required_columns: Sequence[str] = ANALYSIS_COLUMNS,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Report each file's column and record counts, missing ``required_columns``, and whether it has the usual header.

    The usual header is the most common one across files. Ties are broken by the smallest file path.
    """
    lines = _filter_csv_lines(lines)
    headers_df = _extract_headers(lines, _find_first_lines(lines))
    most_common_header_df = (
        headers_df.groupBy(HEADER)
        .agg(F.count("*").alias("files"), F.min(FILE_PATH).alias("first_file"))
        .orderBy(F.desc("files"), "first_file")
        .limit(1)
        .select(HEADER)
    )
    non_empty_counts_df = lines.groupBy(FILE_PATH).agg(
        F.count_if(F.length(LINE_BYTES) > 0).alias("filled_lines")
    )
    header_names = _parse_header_names(dialect)
    return headers_df.join(non_empty_counts_df, FILE_PATH).select(
        FILE_PATH,
        F.size(header_names).alias("header_columns"),
        (F.col("filled_lines") - (F.length(HEADER) > 0).cast("int")).alias("records"),
        F.array_join(
            F.array_except(F.lit(sorted(required_columns)), header_names), ","
        ).alias("missing_columns"),
        (F.col(HEADER) == most_common_header_df.scalar()).alias("usual_header"),
    )


def infer_schema(lines: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Infer the narrowest type that fits each column across all files, with its file and non-null value counts."""
    records, layouts, _ = _extract_records(lines, dialect)
    return layouts.infer_types(layouts.split(records)).replace(
        "timestamp_ntz", "timestamp", "data_type"
    )


def profile_column_dependencies(
    lines: DataFrame,
    documented_columns: Sequence[str] = ANALYSIS_COLUMNS,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Measure the approximate functional dependency of every other column on each of the ``documented_columns``.

    Values are compared as text, and only ``records`` where both are non-null are counted. ``exceptions`` is the
    minimum number of records to remove so that each of the ``documented_values`` maps to a single value, and
    ``baseline_exceptions`` is the minimum to remove to make the other column constant. ``strength`` is the relative
    reduction from that baseline: 1 for a name or label of the documented column, near 0 for an unrelated column,
    and null for a constant one.

    All pairs are counted exactly in a single scan; see :mod:`skyledger.operators.contingency`.
    """
    records, layouts, line_count = _extract_records(lines, dialect)
    other_columns = [name for name in layouts.names if name not in documented_columns]
    key_exprs, value_exprs = (
        list(map(layouts.text_of, names))
        for names in (documented_columns, other_columns)
    )
    stats_df = compute_dependency_stats(
        layouts.split(layouts.with_slots(records)), key_exprs, value_exprs, line_count
    )
    stats_df = stats_df.withColumnRenamed("distinct_keys", "documented_values")
    pair_names = {
        "documented_column": [
            name for name in documented_columns for _ in other_columns
        ],
        "column_name": other_columns * len(documented_columns),
    }
    pairs = pa.table(pair_names, pa.schema(dict.fromkeys(pair_names, pa.string())))
    pairs_df = lines.sparkSession.createDataFrame(
        pairs.append_column("pair", pa.array(range(len(pairs)), pa.int32()))
    )
    pair_stats_df = pairs_df.join(stats_df, "pair", "left").drop("pair").fillna(0)
    return pair_stats_df.withColumn(
        "strength", 1 - F.try_divide("exceptions", "baseline_exceptions")
    )


def load_strict(
    lines: DataFrame, output_dir: str, dialect: Dialect = Dialect()
) -> StrictLoadResult:
    """Write well-formed records to a typed table and quarantine the rest with their raw bytes and a ``reason``.

    The reason is the first match among ``bad_quotes``, ``too_few_fields``, ``too_many_fields`` and
    ``bad_number``. Records are not rejected for columns missing from their file or for implausible values.
    """
    records, layouts, _ = _extract_records(lines, dialect)
    is_malformed = F.isnotnull(REASON)
    checked_df = _add_rejection_reason(
        layouts.split(layouts.with_slots(records)), layouts
    )
    checked_df = checked_df.withColumn(
        LINE_BYTES, F.when(is_malformed, F.col(LINE_BYTES))
    )
    audit_columns = [FILE_PATH, LINE_NO, LINE_BYTES, REASON]
    checked_df, observation = observe(
        checked_df.select(*audit_columns, SLOTS, *layouts.fields),
        accepted=F.count_if(~is_malformed),
        quarantined=F.count_if(is_malformed),
    )
    typed_df = checked_df.selectExpr(
        *audit_columns, *layouts.columns(STAGE_TYPES, taken=audit_columns)
    )
    accepted_df, quarantined_df = write_with_quarantine(
        typed_df, is_malformed, output_dir
    )
    counts = observation.get
    log.info("%(accepted)d records accepted, %(quarantined)d quarantined", counts)
    return StrictLoadResult(
        accepted_df.drop(LINE_BYTES, REASON),
        quarantined_df.select(audit_columns),
        counts["accepted"],
        counts["quarantined"],
    )


def _filter_csv_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col(FILE_PATH).endswith(CSV_EXTENSION))


def _find_first_lines(lines: DataFrame) -> Stored:
    """Checkpoint each file's first line number, with metrics for their maximum (``latest``) and the total ``lines``."""
    per_file_df = lines.groupBy(FILE_PATH).agg(
        F.min(LINE_NO).alias(LINE_NO), F.count("*").alias("lines")
    )
    return checkpoint(
        per_file_df, latest=F.max(LINE_NO), lines=F.coalesce(F.sum("lines"), F.lit(0))
    )


def _extract_headers(lines: DataFrame, first_lines: Stored) -> DataFrame:
    """Return each file's ``header`` and ``header_no``. The line number predicate lets the scan skip pages."""
    candidates_df = lines.filter(F.col(LINE_NO) <= F.lit(first_lines.metrics["latest"]))
    headers_df = candidates_df.join(
        first_lines.as_lookup(), [FILE_PATH, LINE_NO], "left_semi"
    )
    return checkpoint(
        headers_df.withColumnsRenamed({LINE_NO: "header_no", LINE_BYTES: HEADER})
    ).rows


def _extract_records(
    lines: DataFrame, dialect: Dialect
) -> tuple[DataFrame, Layouts, int]:
    """Return the records tagged with their ``layout`` key, the layouts, and the total line count."""
    lines = _filter_csv_lines(lines)
    first_lines = _find_first_lines(lines)
    headers_df = _extract_headers(lines, first_lines)
    layouts = Layouts(collect_distinct_headers(headers_df), dialect)

    file_layouts_df = headers_df.select(
        FILE_PATH, "header_no", layout_key(HEADER).alias(LAYOUT)
    )
    is_record = (F.col(LINE_NO) > F.col("header_no")) & (F.length(LINE_BYTES) > 0)
    records = lines.join(first_lines.as_lookup(file_layouts_df), FILE_PATH).filter(
        is_record
    )
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if first_lines.metrics["lines"] < parallelism * _LINES_PER_TASK:
        records = records.repartition(parallelism)
    return records, layouts, first_lines.metrics["lines"]


def _separator_pattern(dialect: Dialect) -> str:
    return f"\\x{ord(dialect.separator):02x}"


def _parse_header_names(dialect: Dialect) -> Column:
    separator = _separator_pattern(dialect)
    line = F.concat(F.lit(dialect.separator), dialect.decode(HEADER))
    fields = F.regexp_extract_all(
        line, F.lit(f'{separator}((?:"{_QUOTED_FIELD_TAIL_PATTERN})?[^{separator}]*+)')
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.rlike(rf'\A"{_QUOTED_FIELD_TAIL_PATTERN}\z'), unescaped
        ).otherwise(field)

    return F.transform(fields, unquote)


def _add_rejection_reason(records: DataFrame, layouts: Layouts) -> DataFrame:
    dialect = layouts.dialect
    quoted_field_pattern = (
        f'"(?<![^{_separator_pattern(dialect)}]"){_QUOTED_FIELD_TAIL_PATTERN}'
    )
    # Mask properly closed quoted fields so that separators inside quotes are not counted.
    records = records.withColumn(
        "bare", F.regexp_replace(dialect.decode(LINE_BYTES), quoted_field_pattern, "_")
    )
    masked_line = F.col("bare")
    separator_count = F.octet_length(masked_line) - F.octet_length(
        F.replace(masked_line, F.lit(dialect.separator))
    )
    field_count_diff = separator_count + 1 - F.size(SLOTS)
    bad_number_exprs = (
        f"NOT {full_match_expr(layouts.text_of(name), pattern)}"
        for name, pattern in _STRICT_NUMBER_PATTERNS.items()
    )
    return records.withColumn("surplus", field_count_diff).withColumn(
        REASON,
        F.when(
            masked_line.startswith('"') | masked_line.contains(f'{dialect.separator}"'),
            "bad_quotes",
        )
        .when(F.col("surplus") < 0, "too_few_fields")
        .when(F.col("surplus") > 0, "too_many_fields")
        .when(F.expr(" OR ".join(bad_number_exprs)), "bad_number"),
    )
