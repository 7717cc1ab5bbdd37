"""Repair obvious data entry errors before cleaning, so that reports do not split or drop the affected traffic.

A value is changed only when a reference table or another column in the row determines the correct value, and
every change is logged. Repairs are idempotent.
"""

import logging
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.names import quoted
from skyledger.preparation.cleaning import clean
from skyledger.schema import (
    AIRLINE,
    AIRPORT_CODE,
    COUNTRY,
    DEPARTED_AT,
    DESTINATION,
    FIRST_YEAR,
    LAST_YEAR,
    MONTH,
    NATURE,
    ORIGIN,
    STAGE_CODE,
    STAGE_ID,
    YEAR,
)
from skyledger.sources.store import read_attachment, write_store
from skyledger.workspace import Stored, checkpoint

log = logging.getLogger(__name__)

REPAIRS, CHANGES = "repairs", "changes"
REPAIRED_COLUMNS = (AIRLINE, STAGE_CODE, ORIGIN, DESTINATION, YEAR, MONTH, NATURE)

# The two values of the stage nature column, as spelled in the source data.
DOMESTIC = "Doméstica"
INTERNATIONAL = "Internacional"

_SINGLE_DIGIT_PATTERN = r"\A *0*([0-9])(\.0)? *\z"


@dataclass(frozen=True)
class RepairResult:
    """The persisted clean table, its change log, and the number of changes per column."""

    stages: DataFrame
    changes: DataFrame
    counts: dict[str, int]


def repair_stages(
    stages: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Repair the raw stages and add a ``changes`` array of (column_name, old_value, new_value) structs.

    - An unknown airline or airport code is trimmed and upper-cased if the result is in its reference table.
    - A stage code such as ``02``, ``0.0`` or one padded with spaces is normalized to a single digit.
    - The nature is derived from the origin and destination countries when both are in the airport table.
    - A null or out-of-range year or month is derived from the departure time, if that is within the published years.
    """
    airline_lookup = _build_code_lookup(airlines.select(F.col(AIRLINE).alias("code")))
    airport_lookup = _build_code_lookup(
        airports.select(F.col(AIRPORT_CODE).alias("code"), COUNTRY)
    )
    df = stages.select(F.struct("*").alias("filed"))
    original = F.col("filed")
    for name, lookup in (
        (AIRLINE, airline_lookup),
        (ORIGIN, airport_lookup),
        (DESTINATION, airport_lookup),
    ):
        df = _join_register_entry(df, original[name], lookup, name)

    departed_at = original[DEPARTED_AT]
    has_valid_departure = F.year(departed_at).between(FIRST_YEAR, LAST_YEAR)
    is_domestic = F.col(ORIGIN)[COUNTRY] == F.col(DESTINATION)[COUNTRY]

    def impute_from_departure(name: str, low: int, high: int, value: Column) -> Column:
        return F.when(
            has_valid_departure & ~original[name].between(low, high).eqNullSafe(True),
            value,
        )

    corrections = {
        name: F.col(name)["code"] for name in (AIRLINE, ORIGIN, DESTINATION)
    } | {
        STAGE_CODE: F.nullif(
            F.regexp_extract(original[STAGE_CODE], _SINGLE_DIGIT_PATTERN, 1), F.lit("")
        ),
        YEAR: impute_from_departure(YEAR, FIRST_YEAR, LAST_YEAR, F.year(departed_at)),
        MONTH: impute_from_departure(MONTH, 1, 12, F.month(departed_at)),
        NATURE: F.when(is_domestic, DOMESTIC).when(~is_domestic, INTERNATIONAL),
    }
    df = df.select(
        "filed",
        *(
            F.coalesce(value, original[name]).alias(name)
            for name, value in corrections.items()
        ),
    )

    def build_change_entry(name: str) -> Column:
        values = original[name].cast("string").alias("old_value"), F.col(name).cast(
            "string"
        ).alias("new_value")
        return F.when(
            ~original[name].eqNullSafe(F.col(name)),
            F.struct(F.lit(name).alias("column_name"), *values),
        )

    output_names = [name for name in stages.columns if name != CHANGES]
    columns = (
        F.col(name if name in corrections else f"filed.{quoted(name)}")
        for name in output_names
    )
    return df.select(
        *columns,
        F.array_compact(F.array(*map(build_change_entry, REPAIRED_COLUMNS))).alias(
            CHANGES
        ),
    )


def repair_and_store(
    stages: DataFrame, airlines: DataFrame, airports: DataFrame, output_dir: str
) -> RepairResult:
    """Repair and clean the stages and overwrite the store at ``output_dir``. ``repairs`` lists the changed columns.

    The change log also includes rows that cleaning later drops. It is overwritten together with the table.
    """
    repaired_df = repair_stages(stages, airlines, airports)
    annotated_df = repaired_df.withColumn(
        REPAIRS, F.array_join(f"{CHANGES}.column_name", ",")
    ).drop(CHANGES)
    attachments = {CHANGES: repaired_df.select(STAGE_ID, F.inline(CHANGES))}
    stored_df = write_store(
        clean(annotated_df), output_dir, max_files=None, attachments=attachments
    )
    changes_df = read_attachment(stages.sparkSession, output_dir, CHANGES)
    counts = dict.fromkeys(REPAIRED_COLUMNS, 0) | dict(
        changes_df.groupBy("column_name").count().collect()
    )
    log.info("Repairs per column: %s", counts)
    return RepairResult(stored_df, changes_df, counts)


def _normalize_code(code: Column) -> Column:
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)


def _build_code_lookup(reference_df: DataFrame) -> Stored:
    """Build a map of ``code`` to entry per normalized code, so one join resolves both exact and normalized matches."""
    entries = F.map_from_entries(F.collect_list(F.struct("code", "entry")))
    deduped_df = (
        reference_df.dropna(subset="code")
        .groupBy("code")
        .agg(F.max(F.struct(*reference_df.columns)).alias("entry"))
    )
    return checkpoint(
        deduped_df.groupBy(_normalize_code(F.col("code")).alias("tidy")).agg(
            entries.alias("entries")
        )
    )


def _join_register_entry(
    df: DataFrame, code: Column, lookup: Stored, output_col: str
) -> DataFrame:
    """Add the lookup entry for ``code`` as ``output_col``, preferring an exact match over a normalized one."""
    joined_df = df.withColumn("tidy", _normalize_code(code)).join(
        lookup.as_lookup(), "tidy", "left"
    )
    entry = F.coalesce(
        F.try_element_at("entries", code), F.try_element_at("entries", F.col("tidy"))
    )
    return joined_df.withColumn(output_col, entry).drop("tidy", "entries")
