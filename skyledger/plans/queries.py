"""Jobs that store and update the stages of a data folder.

Each job writes its tables to ``output_dir``, which defaults to a new folder in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import reissues
from skyledger.plans.current import build_current_traffic
from skyledger.plans.revisions import RevisableStages
from skyledger.preparation.cleaning import clean
from skyledger.schema import CORE_COLUMNS
from skyledger.sources import tables
from skyledger.sources.store import DEFAULT_MAX_FILES, write_store
from skyledger.workspace import new_scratch_path


def parquet_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = DEFAULT_MAX_FILES,
) -> DataFrame:
    """Write the clean table to Parquet and read it back.

    For a large table, pass ``max_files=None`` so that every task writes its own partition.
    """
    stages = clean(tables.read_full_stages(spark, data_dir))
    return write_store(
        stages, output_dir or new_scratch_path(spark, "clean"), max_files=max_files
    )


def upsert_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the raw stages, merge the revision feed into them and return the resulting table."""
    output_dir = output_dir or new_scratch_path(spark, "revised")
    stages_table = RevisableStages(spark, f"{output_dir}/stages")
    stages_table.load(tables.read_full_stages(spark, data_dir))
    stages_table.merge(
        tables.read_revisions(spark, data_dir), rejected_dir=f"{output_dir}/invalid"
    )
    return stages_table.read().select(*CORE_COLUMNS)


def replace_reissued_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the clean table partitioned by month, overwrite the reissued months and return the monthly totals."""
    store = output_dir or new_scratch_path(spark, "monthly")
    write_store(
        clean(tables.read_full_stages(spark, data_dir)),
        store,
        partition_by=reissues.MONTH_KEYS,
    )
    reissues.replace_months(tables.read_reissues(spark, data_dir), store)
    return reissues.summarize_months(spark, store)


def reissue_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest reissue of each month with its original publication."""
    return reissues.diff_reissues(
        tables.stages(spark, data_dir), tables.read_reissues(spark, data_dir)
    )


def current_traffic_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the clean table with all reissues and revisions applied, and return its totals after each step."""
    sources = (
        tables.stages(spark, data_dir),
        tables.read_reissues(spark, data_dir),
        tables.read_revisions(spark, data_dir),
    )
    return build_current_traffic(
        *sources, output_dir or new_scratch_path(spark, "current")
    ).reconciliation
