"""Compare and apply reissued months. The highest version of a month is a full snapshot that replaces it."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.totals import ALL_TOTALS, totals_by
from skyledger.preparation.cleaning import clean, is_commercial
from skyledger.schema import MONTH, PASSENGERS, VERSION, YEAR
from skyledger.sources import files, swap
from skyledger.sources.store import (
    StoreError,
    describe_store,
    read_store,
    replace_partitions,
)
from skyledger.workspace import checkpoint

log = logging.getLogger(__name__)

MONTH_KEYS = [YEAR, MONTH]
_LEDGER_DIR = "_reissues"


def diff_reissues(stages: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count the unchanged, removed and added rows in each reissued month's latest version, relative to raw ``stages``.

    Rows are compared on the columns common to both tables, and duplicates are counted individually. Both sides
    are unioned and aggregated, which avoids a full outer join and combines duplicates before the shuffle.
    """
    latest_versions_df = checkpoint(
        _drop_incomplete_reissues(reissues)
        .groupBy(*MONTH_KEYS)
        .agg(F.max(VERSION).alias(VERSION))
    ).as_lookup()
    common_columns = [
        name for name in reissues.columns if name in stages.columns and name != VERSION
    ]
    old_df = stages.join(latest_versions_df, MONTH_KEYS).select(
        *common_columns, VERSION, F.lit(False).alias("is_new")
    )
    new_df = reissues.join(latest_versions_df, [*MONTH_KEYS, VERSION]).select(
        *common_columns, VERSION, F.lit(True).alias("is_new")
    )
    old_count, new_count = F.col("old"), F.col("new")
    unchanged_count = F.least(old_count, new_count)
    return (
        old_df.unionByName(new_df)
        .groupBy(*common_columns, VERSION)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .groupBy(*MONTH_KEYS, VERSION)
        .agg(
            F.sum(unchanged_count).alias("unchanged"),
            F.sum(old_count - unchanged_count).alias("removed"),
            F.sum(new_count - unchanged_count).alias("added"),
            F.sum((new_count - old_count) * F.coalesce(PASSENGERS, F.lit(0))).alias(
                "passenger_change"
            ),
        )
    )


def replace_months(reissues: DataFrame, store: str) -> int:
    """Overwrite reissued months in a clean store partitioned by year and month, and return the number replaced.

    Other partitions are not modified. The applied versions are written last, as a new ledger entry, so an
    interrupted run is safe to retry. A version that is not newer than the applied one is skipped.
    """
    spark = reissues.sparkSession
    swap.complete_pending_swap(spark, store)
    if describe_store(spark, store).partition_by != MONTH_KEYS:
        raise StoreError(
            f"Months can only be replaced in a store partitioned by {MONTH_KEYS}, unlike {store}."
        )
    ledger = _open_ledger(spark, store)
    applied_versions = _read_applied_versions(ledger)
    # Collects only one row per target partition.
    reissued_months = (
        _drop_incomplete_reissues(reissues)
        .groupBy(*MONTH_KEYS, VERSION)
        .agg(F.count_if(is_commercial()).alias("kept"))
        .groupBy(*MONTH_KEYS)
        .agg(F.max(VERSION).alias(VERSION), F.max_by("kept", VERSION).alias("kept"))
        .collect()
    )
    months_to_replace = [
        row
        for row in reissued_months
        if row[VERSION]
        > applied_versions.get((row[YEAR], row[MONTH]), row[VERSION] - 1)
    ]
    if months_to_replace:
        new_versions = {
            (row[YEAR], row[MONTH]): row[VERSION] for row in months_to_replace
        }
        replacement_df = clean(
            reissues.join(
                _versions_to_df(spark, new_versions),
                [*MONTH_KEYS, VERSION],
                "left_semi",
            )
        )
        replace_partitions(
            replacement_df,
            store,
            emptied=[row.asDict() for row in months_to_replace if not row["kept"]],
        )
        ledger.append(
            {
                "versions": [
                    [*month, version]
                    for month, version in sorted(
                        (applied_versions | new_versions).items()
                    )
                ]
            }
        )
    log.info(
        "Replaced %d of %d reissued months in %s",
        len(months_to_replace),
        len(reissued_months),
        store,
    )
    return len(months_to_replace)


def summarize_months(spark: SparkSession, store: str) -> DataFrame:
    """Return the totals of each month in the store and its applied version, which is null if never reissued."""
    versions_df = _versions_to_df(
        spark, _read_applied_versions(_open_ledger(spark, store))
    )
    totals_df = totals_by(read_store(spark, store), MONTH_KEYS)
    return totals_df.join(versions_df, MONTH_KEYS, "left").select(
        *MONTH_KEYS, VERSION, *ALL_TOTALS
    )


def _drop_incomplete_reissues(reissues: DataFrame) -> DataFrame:
    return reissues.dropna(subset=[*MONTH_KEYS, VERSION])


def _open_ledger(spark: SparkSession, store: str) -> files.Journal:
    return files.Journal(spark, f"{store}/{_LEDGER_DIR}")


def _read_applied_versions(ledger: files.Journal) -> dict[tuple[int, int], int]:
    latest_entry = next(ledger.newest_first(), {"versions": []})
    return {(year, month): version for year, month, version in latest_entry["versions"]}


def _versions_to_df(
    spark: SparkSession, versions: dict[tuple[int, int], int]
) -> DataFrame:
    rows = [
        {YEAR: year, MONTH: month, VERSION: version}
        for (year, month), version in versions.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema(dict.fromkeys([*MONTH_KEYS, VERSION], pa.int32()))
        )
    )
