"""Cleaning and sampling queries over the flight stages in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import sampling
from skyledger.preparation import cleaning, filings, repairs
from skyledger.schema import CORE_COLUMNS, FILED_AT
from skyledger.sources import tables
from skyledger.sources.store import write_store
from skyledger.workspace import new_scratch_path

log = logging.getLogger(__name__)


def filter_stage_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the regular and extra stages, with no other cleaning applied."""
    return cleaning.filter_commercial(tables.read_full_stages(spark, data_dir))


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stages with null passenger and cargo values filled with 0."""
    return cleaning.fill_measures(tables.read_full_stages(spark, data_dir))


def clean_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned stages and log their row count. The count reads only the stage code column."""
    stages = cleaning.clean(tables.read_full_stages(spark, data_dir))
    log.info("%d rows kept by the stage-code filter", stages.count())
    return stages


def step_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning reads, keeps, drops and fills."""
    return cleaning.count_cleaning_rows(tables.stages(spark, data_dir))


def stage_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by stage code to show what cleaning filters out."""
    return cleaning.traffic_by_code(tables.stages(spark, data_dir))


def latest_filing_per_stage(
    spark: SparkSession, data_dir: str, unnumbered_dir: str | None = None
) -> DataFrame:
    """Return the latest filing for each stage. Rows without a stage ID are written to ``unnumbered_dir``."""
    stages = tables.stages(spark, data_dir)
    write_store(
        filings.get_unnumbered_filings(stages),
        unnumbered_dir or new_scratch_path(spark, "unnumbered"),
        max_files=None,
    )
    return filings.get_latest_filings(stages.select(*CORE_COLUMNS, FILED_AT))


def repair_stages_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair invalid codes, periods and stage natures, then clean the rows and write them with a change log."""
    reference_tables = tables.read_airlines(spark, data_dir), tables.airports(
        spark, data_dir
    )
    output_dir = output_dir or new_scratch_path(spark, "repaired")
    result = repairs.repair_and_store(
        tables.read_full_stages(spark, data_dir), *reference_tables, output_dir
    )
    return result.stages.select(*CORE_COLUMNS, repairs.REPAIRS)


def sample_stages(
    spark: SparkSession,
    data_dir: str,
    fraction: float = sampling.DEFAULT_FRACTION,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return a seeded random sample of the raw stages and log its row count. The count reads no columns."""
    sample = sampling.random_sample(
        tables.read_full_stages(spark, data_dir), fraction, seed
    )
    log.info("%d rows drawn at fraction %s", sample.count(), fraction)
    return sample


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample keyed on stage ID, reproducible across environments."""
    return sampling.keyed_sample(tables.stages(spark, data_dir)).select(*CORE_COLUMNS)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 commercial stages per airline, with sampling weights."""
    return sampling.stratified_sample(
        cleaning.load_commercial(spark, data_dir).select(*CORE_COLUMNS)
    )


def sample_scaled_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's passenger total and its standard error from a 2% sample."""
    return sampling.estimate_passengers(
        sampling.random_sample(cleaning.load_clean(spark, data_dir))
    )
