"""Data quality queries over the tables in a data directory.

Checks that persist rows write them to ``output_dir``, which defaults to a new folder in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.preparation.cleaning import filter_commercial
from skyledger.quality import coverage, csv_audit, profile, timing, validation
from skyledger.schema import FILE_PATH, LINE_NO
from skyledger.sources import tables
from skyledger.workspace import new_scratch_path


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and maximum string length of each column of the raw stages."""
    return profile.profile_columns(tables.read_full_stages(spark, data_dir))


def repeated_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicate rows inflate each airline's yearly traffic."""
    return profile.measure_duplicate_impact(
        filter_commercial(tables.read_full_stages(spark, data_dir))
    )


def validate_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined raw stages separately, and return the failure counts per rule."""
    result = validation.validate(
        tables.read_full_stages(spark, data_dir),
        output_dir or new_scratch_path(spark, "validated"),
    )
    return validation.count_failures_by_rule(result.quarantined)


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airline and airport codes missing from the reference tables, with suggested corrections."""
    reference_tables = tables.read_airlines(spark, data_dir), tables.airports(
        spark, data_dir
    )
    return coverage.find_unknown_codes(
        tables.stages(spark, data_dir), *reference_tables
    )


def missing_filing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month ranges in which an airline has no filings."""
    return coverage.find_missing_filing_months(tables.stages(spark, data_dir))


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's filing delay and late filing rate."""
    return timing.compute_filing_delays(tables.stages(spark, data_dir))


def overlapping_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stages whose aircraft is recorded as departing again before it arrives."""
    return timing.find_overlapping_stages(tables.stages(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived CSV file for missing required columns or an unusual header."""
    return csv_audit.check_headers(tables.read_csv_lines(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of the archived CSV files."""
    return csv_audit.infer_schema(tables.read_csv_lines(spark, data_dir))


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived CSV files in strict mode and return each malformed record's file, line number and reason."""
    result = csv_audit.load_strict(
        tables.read_csv_lines(spark, data_dir),
        output_dir or new_scratch_path(spark, "strict-load"),
    )
    return result.quarantined.select(FILE_PATH, LINE_NO, csv_audit.REASON)


def csv_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the functional dependency of undocumented columns on documented ones in the archived CSV files."""
    return csv_audit.profile_column_dependencies(tables.read_csv_lines(spark, data_dir))
