"""Tests for out-of-order, replayed and interrupted revisions, reissues and incremental batches."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger.operators.totals import totals_by
from skyledger.plans import queries, reissues
from skyledger.plans.revisions import RevisableStages
from skyledger.plans.running_totals import monthly_airline_totals
from skyledger.preparation.cleaning import clean, load_clean
from skyledger.schema import (
    AIRLINE,
    CORE_COLUMNS,
    MONTH,
    OPERATION,
    PASSENGERS,
    REMARK,
    REVISION_ID,
    STAGE_ID,
    YEAR,
)
from skyledger.sources import tables
from skyledger.sources.store import StoreError, write_store
from tests.invented import make_df, make_stage, write_files
from tests.support import assert_same_rows, snapshot_data_files, rows, stopping_before

LARGE_ID_GAP = 10**9


def make_revision(revision_id, operation, day, **overrides):
    return make_stage(
        message=revision_id,
        operation=operation,
        revised=day and datetime(2024, 1, day),
        **overrides,
    )


def make_revisions_df(spark, *revisions):
    return make_df(spark, revisions, "stage_revisions")


def make_reissues_df(spark, *stages):
    return make_df(spark, stages, "reissued_stages")


@pytest.fixture
def stored(spark, tmp_path):
    table = RevisableStages(spark, str(tmp_path / "stages"))
    initial_stages = [
        make_stage(id=1, remark="kept"),
        make_stage(id=2),
        make_stage(id=2),
        make_stage(id=LARGE_ID_GAP),
        make_stage(id=None),
        make_stage(id=None),
    ]
    table.load(make_df(spark, initial_stages))
    return table


def test_late_update_does_not_restore_deleted_stage(spark, stored, tmp_path):
    stored.merge(
        make_revisions_df(spark, make_revision(1, "D", 5, id=2)),
        str(tmp_path / "first"),
    )
    stored.merge(
        make_revisions_df(
            spark, make_revision(2, "U", 4, id=2), make_revision(3, "I", None, id=2)
        ),
        str(tmp_path / "second"),
    )
    assert_same_rows(
        rows(stored.read(), STAGE_ID, REMARK),
        [(1, "kept"), (LARGE_ID_GAP, None), (None, None), (None, None)],
    )


def test_invalid_revisions_are_quarantined(spark, stored, tmp_path):
    revisions = [
        make_revision(1, "U", 1, id=2, passengers=7),
        make_revision(2, "u", 2, id=2),
        make_revision(3, None, 2, id=1),
    ]
    stored.merge(
        make_revisions_df(spark, *revisions, make_revision(4, "D", 2, id=None)),
        str(tmp_path / "invalid"),
    )
    assert_same_rows(
        rows(spark.read.parquet(str(tmp_path / "invalid")), OPERATION),
        [("u",), (None,), ("D",)],
    )
    assert rows(stored.read().filter(F.col(STAGE_ID) == 2), PASSENGERS) == [(7,)]


def test_merge_across_full_key_range_only_appends_revisions_until_compaction(
    spark, stored, tmp_path
):
    files_before = snapshot_data_files(tmp_path / "stages")
    for day in (1, 2):
        revisions = [
            make_revision(day, "U", day, id=1, passengers=day),
            make_revision(10 + day, "D", day, id=LARGE_ID_GAP),
        ]
        stored.merge(make_revisions_df(spark, *revisions), str(tmp_path / "invalid"))
    files_after = snapshot_data_files(tmp_path / "stages")
    merged_rows = rows(stored.read())
    assert (
        files_before.items() < files_after.items()
        and not stored.table.superseded_folders()
    )
    assert (
        spark.read.parquet(*map(str, files_after.keys() - files_before.keys())).count()
        == 4
    )

    stored.compact()
    assert stored.table.read().count() == 6
    stored.merge(
        make_revisions_df(
            spark,
            make_revision(0, "U", 1, id=LARGE_ID_GAP),
            make_revision(0, "U", 1, id=1),
        ),
        str(tmp_path / "invalid"),
    )
    assert_same_rows(rows(stored.read()), merged_rows)


def test_interrupted_merge_leaves_table_usable(spark, stored, tmp_path):
    deletion_df = make_revisions_df(spark, make_revision(1, "D", 1, id=2))
    with stopping_before("commits/"):
        stored.merge(deletion_df, str(tmp_path / "invalid"))
    reopened_table = RevisableStages(spark, str(tmp_path / "stages"))
    assert reopened_table.read().count() == 6
    reopened_table.merge(deletion_df, str(tmp_path / "invalid"))
    assert reopened_table.read().count() == 4


@pytest.fixture
def monthly(spark, tmp_path):
    initial_stages = [
        make_stage(month=month, passengers=10) for month in (1, 1, 2, 3, None)
    ]
    write_store(
        clean(make_df(spark, initial_stages)),
        str(tmp_path),
        partition_by=reissues.MONTH_KEYS,
    )
    return str(tmp_path)


def collect_monthly_summary(spark, store_path):
    return set(
        rows(
            reissues.summarize_months(spark, store_path),
            MONTH,
            "nr_versao",
            "total_passag_pagos",
        )
    )


def test_reissues_overwrite_only_affected_month_partitions(spark, monthly):
    unaffected_files = {
        path: state
        for path, state in snapshot_data_files(monthly).items()
        if path.parent.name[-2:] not in ("=1", "=2")
    }
    reissues_df = make_reissues_df(
        spark,
        make_stage(version=2, passengers=5),
        make_stage(version=3, passengers=6),
        make_stage(month=2, version=2, code="D"),
    )
    assert reissues.replace_months(reissues_df, monthly) == 2
    assert collect_monthly_summary(spark, monthly) == {
        (1, 3, 6),
        (3, None, 10),
        (None, None, 10),
    }
    assert (
        len(unaffected_files) == 2
        and unaffected_files.items() < snapshot_data_files(monthly).items()
    )

    files_after = snapshot_data_files(monthly)
    assert reissues.replace_months(reissues_df, monthly) == 0
    assert (
        reissues.replace_months(
            make_reissues_df(
                spark, make_stage(version=2), make_stage(month=2, version=1)
            ),
            monthly,
        )
        == 0
    )
    assert snapshot_data_files(monthly) == files_after


def test_interrupted_month_replacement_can_be_retried(spark, monthly):
    reissues_df = make_reissues_df(
        spark,
        make_stage(version=2, passengers=5),
        make_stage(month=2, version=2, code="D"),
    )
    with stopping_before("_reissues"):
        reissues.replace_months(reissues_df, monthly)
    reissues.replace_months(reissues_df, monthly)
    assert collect_monthly_summary(spark, monthly) == {
        (1, 2, 5),
        (3, None, 10),
        (None, None, 10),
    }


def test_truncated_ledger_record_does_not_lose_earlier_versions(spark, monthly):
    reissues.replace_months(
        make_reissues_df(spark, make_stage(version=3, passengers=6)), monthly
    )
    # Simulate a truncated record left by a writer that was killed mid-write.
    write_files(monthly, {"_reissues/0000000002.json": '{"versions": [[2019, '})
    late_reissues_df = make_reissues_df(
        spark,
        make_stage(version=2, passengers=5),
        make_stage(month=2, version=2, passengers=7),
    )
    assert reissues.replace_months(late_reissues_df, monthly) == 1
    assert collect_monthly_summary(spark, monthly) == {
        (1, 3, 6),
        (2, 2, 7),
        (3, None, 10),
        (None, None, 10),
    }
    assert (
        write_store(
            clean(make_df(spark, [make_stage()])),
            monthly,
            partition_by=reissues.MONTH_KEYS,
        ).count()
        == 1
    )


def test_replace_months_rejects_incompatible_partitioning(spark, tmp_path):
    write_store(make_df(spark, [make_stage()]), str(tmp_path), partition_by=[YEAR])
    with pytest.raises(StoreError, match="partitioned by"):
        reissues.replace_months(
            make_reissues_df(spark, make_stage(version=2)), str(tmp_path)
        )


def test_batches_are_aggregated_exactly_once_despite_interruptions(
    spark, awkward_dir, tmp_path
):
    stages_df = load_clean(spark, awkward_dir)
    batches = {
        f"delivery {bucket}": stages_df.filter(
            F.pmod(F.xxhash64(STAGE_ID), 3) == bucket
        )
        for bucket in range(3)
    }
    batches["nothing new"] = stages_df.limit(0)
    for batch_id, batch_df in batches.items():
        with stopping_before("commits/"):
            monthly_airline_totals(spark, str(tmp_path)).add(batch_df, batch_id)
        assert monthly_airline_totals(spark, str(tmp_path)).add(batch_df, batch_id)
        assert not monthly_airline_totals(spark, str(tmp_path)).add(
            batches["delivery 0"], "delivery 0"
        )
    result_df = monthly_airline_totals(spark, str(tmp_path)).read()
    assert_same_rows(
        rows(result_df), rows(totals_by(stages_df, [AIRLINE, YEAR, MONTH]))
    )
