"""Tests that compare each streaming job with its batch equivalent, across restarts and replayed micro-batches."""

import os
from collections import Counter
from datetime import timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.analyses import traffic
from skyledger.preparation.cleaning import (
    clean,
    fill_measures,
    filter_commercial,
    load_clean,
)
from skyledger.schema import (
    AIRLINE,
    DEPARTED_AT,
    FILE_PATH,
    FILED_AT,
    ORIGIN,
    PASSENGERS,
    STAGE_CODE,
    YEAR,
)
from skyledger.sources import tables
from skyledger.streaming import arrivals
from skyledger.streaming.airport_daily import DailyDepartures
from skyledger.streaming.csv_ingest import CsvIngest
from skyledger.streaming.deduplicate import DeduplicatedStages
from skyledger.streaming.market_share import LiveMarketShare
from skyledger.streaming.revised_totals import RevisedTotals
from tests import plain_csv
from tests.invented import (
    EDGE_CASE_FILES,
    EDGE_CSV,
    make_csv_line_rows,
    make_arrow_table,
    make_df,
    make_stage,
    write_files,
)
from tests.support import (
    assert_same_rows,
    read_commercial_stages,
    rows,
    run_with_injected_crash,
    stopping_before,
    read_table_records,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def waves(spark, tmp_path):
    """Write rows to four files, two at a time, and after each pair yield a stream that reads one file per batch."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def generate_streams(records, table="flight_stages"):
        schema = make_df(spark, [], table).schema
        for parts in ((0, 1), (2, 3)):
            for part in parts:
                pq.write_table(
                    make_arrow_table(records[part::4], table),
                    input_dir / f"{part}.parquet",
                )
            yield spark.readStream.schema(schema).option(
                "maxFilesPerTrigger", 1
            ).parquet(str(input_dir))

    return generate_streams


def remove_last_batch_commit(job_dir):
    """Delete the last checkpoint commit to simulate a crash after a batch is processed but before it is committed."""
    commits_dir = f"{job_dir}/progress/commits"
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        if os.path.exists(f"{commits_dir}/{name}"):
            os.remove(f"{commits_dir}/{name}")


def test_streaming_market_share_matches_batch_result(spark, awkward_dir, waves, folder):
    for stream in waves(read_table_records(awkward_dir, "flight_stages")):
        LiveMarketShare(spark, folder).start(stream).awaitTermination()
        assert LiveMarketShare(spark, folder).read().count() > 0
        remove_last_batch_commit(folder)
    expected = traffic.market_share(load_clean(spark, awkward_dir), k=100)
    assert rows(LiveMarketShare(spark, folder).read(), *expected.columns) == rows(
        expected
    )


def test_daily_departures_count_on_time_records_exactly_once(
    spark, awkward_dir, waves, folder
):
    for stream in waves(read_table_records(awkward_dir, "flight_stages")):
        with stopping_before("daily/commits"):
            DailyDepartures(spark, folder).start(stream).awaitTermination()
        DailyDepartures(spark, folder).start(stream).awaitTermination()
        remove_last_batch_commit(folder)

    flights = Counter()
    passengers = Counter()
    late_records = []
    for row in read_commercial_stages(awkward_dir):
        if row[ORIGIN] is None or row[DEPARTED_AT] is None:
            continue
        if row[FILED_AT] and row[FILED_AT] - row[DEPARTED_AT] > timedelta(days=30):
            late_records.append((row[DEPARTED_AT], row[FILED_AT]))
        else:
            flights[row[ORIGIN], row[DEPARTED_AT].date()] += 1
            passengers[row[ORIGIN], row[DEPARTED_AT].date()] += row[PASSENGERS] or 0
    job = DailyDepartures(spark, folder)
    assert_same_rows(
        rows(job.read()),
        [(*key, count, passengers[key]) for key, count in flights.items()],
    )
    assert_same_rows(rows(job.read_late(), DEPARTED_AT, FILED_AT), late_records)


def test_deduplicates_across_restarts(spark, awkward_dir, waves, folder):
    for stream in waves(read_table_records(awkward_dir, "flight_stages")):
        DeduplicatedStages(spark, folder).start(stream).awaitTermination()
        remove_last_batch_commit(folder)
    expected = fill_measures(
        filter_commercial(tables.stages(spark, awkward_dir)).distinct()
    )
    assert_same_rows(rows(DeduplicatedStages(spark, folder).read()), rows(expected))


def test_deduplication_handles_signed_zero_nan_and_null(spark, waves, folder):
    nan = float("nan")
    duplicates = [
        make_stage(cargo=0.0),
        make_stage(cargo=-0.0),
        make_stage(cargo=nan),
        make_stage(cargo=nan),
    ]
    distinct_rows = [
        make_stage(cargo=None),
        make_stage(cargo=None, remark=""),
        make_stage(origin=None),
        make_stage(destination=None),
    ]
    for stream in waves(duplicates + distinct_rows):
        DeduplicatedStages(spark, folder).start(stream).awaitTermination()
    assert DeduplicatedStages(spark, folder).read().count() == 6


def test_revision_batch_updates_state_only_for_revised_keys(spark, waves, folder):
    stages = make_df(spark, [make_stage(id=stage_id) for stage_id in range(10_000)])
    messages = [
        make_stage(message=index, operation="U", id=250 * index, passengers=3)
        for index in range(40)
    ]
    for stream in waves(messages, "stage_revisions"):
        query = RevisedTotals(stages, folder).start(stream)
        query.awaitTermination()
    update_counts = [
        sum(operator.numRowsUpdated for operator in batch.stateOperators)
        for batch in query.recentProgress
    ]
    assert update_counts == [10, 10]
    assert rows(RevisedTotals(stages, folder).read()) == [("AAA", 2019, 10_000, 10_080)]


def test_state_holds_only_revised_stages_and_uses_native_operator(spark, waves, folder):
    stages = make_df(
        spark, [make_stage(id=stage_id) for stage_id in [*range(1_000), 7, None]]
    )
    messages = [
        make_stage(message=2, operation="U", id=7, airline="BBB", passengers=20),
        make_stage(message=4, operation="D", id=8),
        make_stage(message=3, operation="U", id=7, airline=None, passengers=30),
        make_stage(message=1, operation="D", id=7),
    ]
    for stream in waves(messages, "stage_revisions"):
        query = RevisedTotals(stages, folder).start(stream)
        query.awaitTermination()
    state = [
        (operator.operatorName, operator.numRowsTotal)
        for operator in query.lastProgress.stateOperators
    ]
    assert state == [("stateStoreSave", 2)]
    assert_same_rows(
        rows(RevisedTotals(stages, folder).read()),
        [("AAA", 2019, 999, 999), (None, 2019, 1, 30)],
    )


def test_group_is_removed_when_its_last_stage_is_deleted(spark, waves, folder):
    stages = make_df(
        spark, [make_stage(id=1), make_stage(id=1), make_stage(id=2, airline="BBB")]
    )
    messages = [
        make_stage(message=1, operation="X", id=2),
        make_stage(message=2, operation="D", id=1),
    ]
    for stream in waves(messages, "stage_revisions"):
        RevisedTotals(stages, folder).start(stream).awaitTermination()
    assert rows(RevisedTotals(stages, folder).read()) == [("BBB", 2019, 1, 1)]


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path, folder):
    input_dir = write_files(tmp_path / "inbox", {"empty.csv": ""})
    CsvIngest(spark, folder).start(input_dir).awaitTermination()
    assert CsvIngest(spark, folder).read().filter(F.isnotnull(STAGE_CODE)).count() == 0

    contents = {
        "_late.csv": EDGE_CSV,
        **EDGE_CASE_FILES,
        "_2020/b.csv": EDGE_CSV,
        "_y=1/c.csv": EDGE_CSV,
    }
    names = list(contents)
    for age, new_files in enumerate((names[:2], names[2:])):
        write_files(input_dir, {name: contents[name] for name in new_files})
        for name in new_files:
            os.utime(f"{input_dir}/{name}", (0, 1_700_000_000 - age * 10**8))
        CsvIngest(spark, folder).start(input_dir, files_per_batch=2).awaitTermination()
        remove_last_batch_commit(folder)
    ingested_df = CsvIngest(spark, folder).read()
    assert "extra" in ingested_df.columns
    assert_same_rows(
        rows(ingested_df),
        plain_csv.select_columns(
            plain_csv.clean_records(make_csv_line_rows(contents)), ingested_df.columns
        ),
    )


def test_single_hidden_file_is_ingested_exactly_once_after_crash(
    spark, tmp_path, folder
):
    input_dir = write_files(tmp_path / "inbox", {"_late.csv": EDGE_CSV})
    with pytest.raises(StreamingQueryException):
        run_with_injected_crash(
            lambda: CsvIngest(spark, folder).start(input_dir).awaitTermination(),
            renames=0,
        )
    assert CsvIngest(spark, folder).read().count() == 0
    for _ in range(2):
        CsvIngest(spark, folder).start(input_dir).awaitTermination()
        assert CsvIngest(spark, folder).read().count() == 11


def test_running_job_ingests_single_hidden_file(spark, tmp_path, folder):
    query = CsvIngest(spark, folder).start(
        str(tmp_path / "inbox"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        os.rename(
            write_files(tmp_path / "written", {"_late.csv": EDGE_CSV}),
            tmp_path / "inbox",
        )
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(CsvIngest(spark, folder).read(), FILE_PATH) == [("_late.csv",)] * 11


def test_poll_skips_earlier_log_entries_and_lists_only_changed_dirs(
    tmp_path, monkeypatch
):
    input_dir = write_files(
        tmp_path / "inbox",
        {f"{year}/{name}": "" for year in range(5) for name in ("a.csv", "b.txt")},
    )
    os.utime(f"{input_dir}/3", (0, 0))
    watcher_args = f"file:{input_dir}", f"file:{tmp_path}/log", ".csv", 2
    assert arrivals.FileWatcher(*watcher_args).poll() == 3

    monkeypatch.setattr(arrivals, "_SETTLING_SECONDS", 0)
    restarted_watcher = arrivals.FileWatcher(*watcher_args)
    listing_spy = Mock(wraps=arrivals.entries_of)
    monkeypatch.setattr(arrivals, "_paths_of", None)
    assert restarted_watcher.poll() == 3
    monkeypatch.setattr(arrivals, "entries_of", listing_spy)
    write_files(input_dir, {"3/.new.csv": ""})
    assert (
        restarted_watcher.poll() == restarted_watcher.poll() == 4
        and listing_spy.call_count == 1
    )
    assert (tmp_path / "log/3.json").read_text() == '["3/.new.csv"]'


def test_reader_sees_updates_from_running_job(spark, waves, folder):
    reader = LiveMarketShare(spark, folder)
    streams = waves([make_stage()] * 4)
    query = LiveMarketShare(spark, folder).start(
        next(streams), every="100 milliseconds"
    )
    try:
        next(streams)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(reader.read()) == [(1, "AAA", 4, 4, 100.0)]
