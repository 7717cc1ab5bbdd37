"""ETL jobs that load a folder of CSV files into a clean stored table and analyze it.

The files are parsed once, both to infer types from all records and to sample rows. Every analysis reads the
store, which is columnar and much smaller. Both jobs build the same table from the same settings, so the report
job can reuse the output of an unsampled batch job.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.analyses import bundles
from skyledger.operators import sampling
from skyledger.preparation import cleaning
from skyledger.schema import MONTH, YEAR
from skyledger.sources import files, listing
from skyledger.sources.csv_files import CsvFiles
from skyledger.sources.csv_folder import stage_csv
from skyledger.sources.csv_layouts import Dialect
from skyledger.sources.store import (
    DEFAULT_MAX_FILES,
    TARGET_FILE_BYTES,
    StoreError,
    describe_store,
    find_store,
    read_attachment,
    write_store,
)
from skyledger.workspace import get_shared_folder

log = logging.getLogger(__name__)

# Name of the store attachment that records the path, size and modification time of each source file.
SOURCES = "sources"


@dataclass(frozen=True)
class Settings:
    """CSV read options and store layout options. See ``read_csv`` and ``write_store``."""

    dialect: Dialect = Dialect()
    infer_types: bool = True
    codes: Sequence[str] = cleaning.COMMERCIAL_CODES
    max_files: int | None = DEFAULT_MAX_FILES
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = (YEAR, MONTH)
    file_bytes: int = TARGET_FILE_BYTES


# For full loads: the file count scales with the data size, and the write needs no shuffle.
UNLIMITED_FILES_SETTINGS = Settings(max_files=None)


@dataclass(frozen=True)
class BuildResult:
    """A newly written clean table, its column and row counts, and the documented columns missing from every file.

    Both row counts come from committed files, so they are exact even if tasks were retried.
    """

    stages: DataFrame
    columns: int
    rows_sampled: int
    rows_kept: int
    absent_columns: Sequence[str]


@dataclass(frozen=True)
class EtlResult:
    """The stored sample and its seven exploratory analyses by name. Results are not scaled to the full dataset."""

    build: BuildResult
    analyses: dict[str, DataFrame]


@dataclass(frozen=True)
class ReportResult:
    """The clean table, its row count and the ten report tables by name."""

    stages: DataFrame
    rows: int
    tables: dict[str, DataFrame]


def build_store(
    spark: SparkSession,
    source: str,
    store: str,
    fraction: float = 1.0,
    seed: int = sampling.DEFAULT_SEED,
    settings: Settings = Settings(),
) -> BuildResult:
    """Read, sample and clean the files under ``source``, then overwrite ``store``, keeping all columns.

    An existing store stays readable until the new one is complete, and is preserved if the build fails.
    """
    check_source_outside_store(spark, source, store)
    source_files = CsvFiles(spark, source)
    with files.own_folder(spark, f"{get_shared_folder(spark)}/load") as staging_dir:
        options = {"infer_types": settings.infer_types, "dialect": settings.dialect}
        staged = stage_csv(
            source_files,
            f"{staging_dir}/records",
            fraction=fraction,
            seed=seed,
            **options,
        )
        stages = write_store(
            cleaning.clean(staged.records, settings.codes),
            store,
            max_files=settings.max_files,
            volume=staged.volume,
            file_bytes=settings.file_bytes,
            partition_by=settings.partition_by,
            cluster_by=settings.cluster_by,
            built_from=_get_build_config(spark, source, fraction, seed, settings),
            attachments={
                SOURCES: source_files.listed().select(listing.FILE_STATE_COLUMNS)
            },
        )
    counts = len(stages.columns), staged.volume.rows, describe_store(spark, store).rows
    log.info("%d columns; %d rows after sampling, %d after filtering", *counts)
    return BuildResult(stages, *counts, staged.absent)


def load_or_build(
    spark: SparkSession,
    source: str,
    store: str,
    fraction: float = 1.0,
    seed: int = sampling.DEFAULT_SEED,
    settings: Settings = Settings(),
    refresh: bool = False,
    check_source: bool = False,
) -> DataFrame:
    """Load the clean table from ``store`` if it is complete and its build config matches; otherwise rebuild it.

    This prevents reusing a partially written store or mistaking a sample for the full dataset. A store with
    inferred types is also reused when type inference is not requested. Reuse does not access the source, unless
    ``check_source`` is set to rebuild a stale store (see :func:`is_stale`). ``refresh`` forces a rebuild.
    """
    build_config = _get_build_config(spark, source, fraction, seed, settings)
    existing_df = (
        None
        if refresh
        else find_store(
            spark, store, build_config, build_config | {"infer_types": True}
        )
    )
    if existing_df is None or (check_source and is_stale(spark, source, store)):
        return build_store(spark, source, store, fraction, seed, settings).stages
    log.info("Reusing the store %s", store)
    return existing_df


def is_stale(spark: SparkSession, source: str, store: str) -> bool:
    """Return whether any CSV file was added, removed or modified since ``store`` was built.

    Compares paths, sizes and modification times without opening the files.
    """
    stored_listing_df = read_attachment(spark, store, SOURCES)
    return stored_listing_df is None or listing.listings_differ(
        stored_listing_df, CsvFiles(spark, source).listed()
    )


def check_source_outside_store(spark: SparkSession, source: str, store: str) -> None:
    """Raise ``StoreError`` if overwriting ``store`` would delete the source files."""
    if files.is_within(spark, source, store):
        raise StoreError(f"Refusing to replace {store}: it holds the source {source}.")


def run_etl(
    spark: SparkSession,
    source: str,
    output: str,
    fraction: float = sampling.DEFAULT_FRACTION,
    seed: int = sampling.DEFAULT_SEED,
    settings: Settings = Settings(),
) -> EtlResult:
    """Run the batch job: store a cleaned, typed sample of the files and run the exploratory analyses on it."""
    build_result = build_store(spark, source, output, fraction, seed, settings)
    return EtlResult(
        build_result, bundles.run_exploratory_analyses(build_result.stages)
    )


def run_report(
    spark: SparkSession,
    source: str,
    store: str,
    settings: Settings = UNLIMITED_FILES_SETTINGS,
    refresh: bool = False,
    check_source: bool = False,
) -> ReportResult:
    """Run the report job: compute the ten report tables over the full dataset, reusing the store if possible."""
    stages = load_or_build(
        spark,
        source,
        store,
        settings=settings,
        refresh=refresh,
        check_source=check_source,
    )
    report = ReportResult(
        stages, describe_store(spark, store).rows, bundles.report(stages)
    )
    log.info(
        "The clean table has %d rows and the schema %s",
        report.rows,
        stages.schema.simpleString(),
    )
    return report


def _get_build_config(
    spark: SparkSession, source: str, fraction: float, seed: int, settings: Settings
) -> dict[str, Any]:
    """Return the parameters that determine a store's contents, in the format recorded in its manifest."""
    return {
        "source": files.qualify_path(spark, source),
        "fraction": float(fraction),
        "seed": seed if fraction < 1 else None,
        "dialect": asdict(settings.dialect),
        "infer_types": settings.infer_types,
        "codes": sorted(settings.codes),
        "partition_by": list(settings.partition_by),
    }
