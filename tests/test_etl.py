"""End-to-end tests for the batch and report jobs, from source files to results."""

import dataclasses
import logging
import os
import re
from pathlib import Path

import pytest

from skyledger import cli
from skyledger.plans import etl
from skyledger.preparation import cleaning
from skyledger.schema import FILE_PATH, STAGE_TYPES, YEAR
from skyledger.sources.store import StoreError, read_store
from tests import plain_csv
from tests.invented import EDGE_CASE_FILES, EDGE_CSV, make_csv_line_rows, write_files
from tests.support import (
    assert_same_rows,
    snapshot_data_files,
    capture_executed_plans,
    rows,
    stopping_before,
)

CLEAN_RECORDS = [
    record | {"extra": record.get("extra") and int(record["extra"])}
    for record in plain_csv.clean_records(make_csv_line_rows(EDGE_CASE_FILES))
]


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "csv", EDGE_CASE_FILES)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def assert_matches_clean_records(stages_df):
    assert dict(stages_df.dtypes)["extra"] == "bigint"
    assert set(stages_df.columns) >= {
        name for record in CLEAN_RECORDS for name in record
    } - {FILE_PATH}
    assert_same_rows(
        rows(stages_df), plain_csv.select_columns(CLEAN_RECORDS, stages_df.columns)
    )


def test_batch_job_writes_store_reports_counts_and_runs_analyses(
    spark, source, store, caplog
):
    with caplog.at_level(logging.INFO, "skyledger"):
        result = etl.run_etl(spark, source, store, fraction=1)
    build = result.build
    raw_count = len(
        list(plain_csv.parse_typed_records(make_csv_line_rows(EDGE_CASE_FILES)))
    )
    assert (build.columns, build.rows_sampled, build.rows_kept) == (
        25,
        raw_count,
        len(CLEAN_RECORDS),
    )
    assert f"{raw_count} rows after sampling" in caplog.text
    assert dict(build.stages.dtypes)["extra"] == "bigint"
    assert_same_rows(
        rows(spark.read.parquet(store), *STAGE_TYPES),
        plain_csv.select_columns(CLEAN_RECORDS, STAGE_TYPES),
    )
    assert len(spark.read.parquet(store).inputFiles()) <= 8
    assert len(result.analyses) == 7 and rows(result.analyses["market_share"])[0][
        :3
    ] == (1, "AAA", 600)


@pytest.mark.parametrize("fraction", [0, 0.3])
@pytest.mark.parametrize(
    "settings",
    [etl.Settings(max_files=1), etl.Settings(infer_types=False, partition_by=[YEAR])],
)
def test_batch_job_analyses_sample_without_scaling(
    spark, tmp_path, store, fraction, settings
):
    source = write_files(
        tmp_path / "many", {f"{index}.csv": EDGE_CSV for index in range(30)}
    )
    result = etl.run_etl(spark, source, store, fraction, settings=settings)
    assert abs(result.build.rows_sampled - 450 * fraction) < 50
    flight_count = sum(count for _, _, count in rows(result.analyses["yearly_traffic"]))
    assert flight_count == result.build.rows_kept == result.build.stages.count()


def test_reuses_complete_store_without_source_files(spark, source, store, tmp_path):
    assert_matches_clean_records(etl.load_or_build(spark, source, store))
    files_before = snapshot_data_files(store)
    (tmp_path / "csv").rename(tmp_path / "elsewhere")
    assert_matches_clean_records(etl.load_or_build(spark, source, store))
    report = etl.run_report(spark, source, store)
    assert (report.rows, len(report.tables)) == (len(CLEAN_RECORDS), 10)
    assert snapshot_data_files(store) == files_before


@pytest.mark.parametrize("settings", [etl.Settings(), etl.Settings(infer_types=False)])
def test_report_reuses_typed_store_from_full_batch_job(
    spark, source, store, tmp_path, settings
):
    etl.run_etl(spark, source, store, fraction=1)
    files_before = snapshot_data_files(store)
    (tmp_path / "csv").rename(tmp_path / "elsewhere")
    assert_matches_clean_records(etl.run_report(spark, source, store, settings).stages)
    assert snapshot_data_files(store) == files_before


def test_rebuilds_store_after_interrupted_build(spark, source, store, tmp_path):
    other_source = write_files(tmp_path / "other", {"a.csv": EDGE_CSV})
    # Simulate partial files left by an interrupted write.
    write_files(
        store,
        {
            "part-99999.parquet": "cut off",
            "_temporary/0/task_1/part-0.parquet": "cut off",
        },
    )
    assert_matches_clean_records(etl.load_or_build(spark, source, store))
    with stopping_before("_manifest"):
        etl.load_or_build(spark, other_source, store)
    assert_matches_clean_records(spark.read.parquet(store))
    assert etl.load_or_build(spark, other_source, store).count() == 11


@pytest.mark.parametrize("fraction", [0.5, 1])
def test_parses_source_once_and_cleans_up_staging_files(spark, source, store, fraction):
    plans = capture_executed_plans(
        spark, lambda: etl.run_etl(spark, source, store, fraction)
    )
    assert len(re.findall("FileScan csv", plans)) == 1
    assert dict(read_store(spark, store).dtypes)["extra"] == "bigint"
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/load-*"))


def test_counts_are_exact_when_shuffle_output_is_lost_mid_job(
    spark, tmp_path, store, monkeypatch
):
    original_clean = cleaning.clean
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def clean_and_drop_shuffle_output(df, codes):
        shuffled_df = original_clean(df, codes).repartition(3).checkpoint(eager=False)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return shuffled_df

    monkeypatch.setattr(cleaning, "clean", clean_and_drop_shuffle_output)
    source = write_files(
        tmp_path / "many", {f"{index}.csv": EDGE_CSV for index in range(30)}
    )
    build = etl.build_store(spark, source, store)
    assert (build.rows_sampled, build.rows_kept, build.stages.count()) == (
        450,
        330,
        330,
    )


def test_report_job_writes_large_store_at_full_parallelism_without_shuffle(
    spark, tmp_path, store, settings
):
    settings("spark.sql.files.maxPartitionBytes", "1m")
    source = write_files(
        tmp_path / "many", {f"{index}.csv": EDGE_CSV for index in range(30)}
    )
    etl_settings = dataclasses.replace(etl.UNLIMITED_FILES_SETTINGS, file_bytes=8_000)
    plans = capture_executed_plans(
        spark, lambda: etl.run_report(spark, source, store, etl_settings)
    )
    assert (
        len({path.name.split("-")[1] for path in Path(store).glob("part-*")}) > 8
        and "RoundRobin" not in plans
    )
    assert read_store(spark, store).count() == 330


def test_check_source_detects_stale_store_without_reading_files(spark, tmp_path, store):
    source = write_files(tmp_path / "csv", {"a.csv": EDGE_CSV, "_b.csv": EDGE_CSV})
    etl.load_or_build(spark, source, store)
    write_files(source, {"notes.txt": "no data"})
    files_before = snapshot_data_files(store)
    plans = capture_executed_plans(
        spark, lambda: etl.load_or_build(spark, source, store, check_source=True)
    )
    assert snapshot_data_files(store) == files_before and not re.search(
        "FileScan (csv|text)|peek", plans
    )

    write_files(source, {"_b.csv": EDGE_CSV.replace("AAA,1,", "AAA,0,")})
    assert etl.load_or_build(spark, source, store).count() == 22
    assert etl.load_or_build(spark, source, store, check_source=True).count() == 23
    assert not etl.is_stale(spark, source, store)
    os.rename(f"{source}/a.csv", f"{source}/a.csv.bak")
    assert etl.is_stale(spark, source, store)


def test_rebuilds_store_created_from_sample_or_different_source(
    spark, source, store, tmp_path
):
    etl.build_store(spark, source, store, fraction=0.3)
    assert_matches_clean_records(etl.load_or_build(spark, source, store))
    other_source = write_files(tmp_path / "other", {"a.csv": EDGE_CSV})
    assert etl.load_or_build(spark, other_source, store).count() == 11
    write_files(other_source, {"b.csv": EDGE_CSV})
    assert etl.load_or_build(spark, other_source, store).count() == 11
    assert etl.load_or_build(spark, other_source, store, refresh=True).count() == 22


def test_missing_source_raises_and_preserves_existing_store(
    spark, source, store, tmp_path
):
    etl.load_or_build(spark, source, store)
    with pytest.raises(FileNotFoundError):
        etl.load_or_build(spark, str(tmp_path / "nowhere"), store)
    assert_matches_clean_records(read_store(spark, store))


def test_rejects_store_path_containing_source(spark, source, tmp_path):
    with pytest.raises(StoreError, match="holds the source"):
        etl.run_etl(spark, source, str(tmp_path))


def test_cli_runs_etl_and_report_jobs(spark, source, store, tmp_path, capsys):
    assert cli.main(["etl", source, store, "--fraction", "1"]) == 0
    assert "market_share_pct" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "report",
                source,
                store,
                "--partition-by",
                YEAR,
                "--save",
                str(tmp_path / "reports"),
            ]
        )
        == 0
    )
    assert "SBGR → SBRJ" in capsys.readouterr().out
    assert read_store(spark, str(tmp_path / "reports/share")).count() == 8


def test_cli_lists_and_runs_queries(spark, awkward_dir, store, tmp_path, capsys):
    assert cli.main(["list"]) == cli.main(["query", "top_airports", awkward_dir]) == 0
    stdout = capsys.readouterr().out
    assert "airport_pagerank" in stdout and "HUB" in stdout
    assert cli.main(["etl", str(tmp_path / "nowhere"), store]) == 1
    assert "No .csv file" in capsys.readouterr().err
    assert cli.main(["query", "top_airports", str(tmp_path)]) == 1
    assert "flight_stages.parquet" in capsys.readouterr().err


def test_cli_runs_store_maintenance_commands(spark, source, store, capsys):
    assert cli.main(["files", source]) == 0
    assert "deep/er/still/deeper/copy.csv" in capsys.readouterr().out
    assert (
        cli.main(["sync", source, store])
        == cli.main(["compact", store])
        == cli.main(["leftovers", store])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "added" in stdout and ".store.replaced-" in stdout
    assert len(read_store(spark, store).inputFiles()) == 1
