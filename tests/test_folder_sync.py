import os
import re

import pytest

from skyledger.plans import folder_sync
from skyledger.plans.folder_sync import sync_store
from skyledger.sources.compaction import compact
from skyledger.sources.store import describe_store, read_store
from tests import plain_csv
from tests.invented import EDGE_CASE_FILES, EDGE_CSV, make_csv_line_rows, write_files
from tests.support import (
    assert_same_rows,
    snapshot_data_files,
    capture_executed_plans,
    rows,
    run_with_injected_crash,
)

SAME_SIZE_CSV = EDGE_CSV.replace("AAA,1,", "AAA,0,")


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def assert_matches_csv_contents(stages_df, contents):
    assert_same_rows(
        rows(stages_df),
        plain_csv.select_columns(
            plain_csv.clean_records(make_csv_line_rows(contents)), stages_df.columns
        ),
    )


def test_sync_reads_only_added_and_changed_files(
    spark, either_size, tmp_path, store, monkeypatch
):
    initial_contents = dict.fromkeys(
        ["stays.csv", "touched.csv", "_rewritten.csv", "goes.csv", "emptied.csv"],
        EDGE_CSV,
    )
    source = write_files(tmp_path / "csv", initial_contents)
    assert_matches_csv_contents(
        sync_store(spark, source, store).stages, initial_contents
    )
    compact(spark, store)

    updated_contents = {
        "touched.csv": EDGE_CSV,
        "_rewritten.csv": SAME_SIZE_CSV,
        "emptied.csv": "",
    } | EDGE_CASE_FILES
    write_files(source, updated_contents)
    os.rename(f"{source}/goes.csv", f"{source}/goes.csv.bak")
    parsed_files = []
    original_read_csv = folder_sync.read_csv
    monkeypatch.setattr(
        folder_sync,
        "read_csv",
        lambda *args, **kwargs: parsed_files.extend(kwargs["only_files"])
        or original_read_csv(*args, **kwargs),
    )
    result = sync_store(spark, source, store, files_per_step=5)

    added_or_changed = {
        name: "added" for name in EDGE_CASE_FILES if name.endswith(".csv")
    }
    added_or_changed |= dict.fromkeys(["_rewritten.csv", "emptied.csv"], "changed")
    unchanged_or_removed = {
        "stays.csv": "unchanged",
        "touched.csv": "unchanged",
        "goes.csv": "removed",
    }
    assert dict(
        rows(result.files)
    ) == added_or_changed | unchanged_or_removed and sorted(parsed_files) == sorted(
        added_or_changed
    )
    assert (
        "extra" in result.stages.columns
        and describe_store(spark, store).rows == result.stages.count()
    )
    assert_matches_csv_contents(
        result.stages, updated_contents | {"stays.csv": EDGE_CSV}
    )

    files_before = snapshot_data_files(tmp_path)
    assert not re.search(
        "FileScan csv|peek",
        capture_executed_plans(spark, lambda: sync_store(spark, source, store)),
    )
    assert snapshot_data_files(tmp_path) == files_before


def test_detects_rewrite_with_same_size_and_mtime_when_trust_times_is_false(
    spark, tmp_path, store
):
    for text in (EDGE_CSV, SAME_SIZE_CSV):
        source = write_files(tmp_path / "csv", {"a.csv": text})
        os.utime(f"{source}/a.csv", (1, 1))
        assert_matches_csv_contents(
            sync_store(spark, source, store).stages, {"a.csv": EDGE_CSV}
        )
    assert_matches_csv_contents(
        sync_store(spark, source, store, trust_times=False).stages,
        {"a.csv": SAME_SIZE_CSV},
    )

    os.rename(f"{source}/a.csv", f"{source}/a.txt")
    assert rows(sync_store(spark, source, store).stages) == []


def test_sync_resumes_after_crash_and_preserves_store_when_source_is_missing(
    spark, tmp_path, store
):
    source = write_files(tmp_path / "csv", {"a.csv": EDGE_CSV})
    sync_store(spark, source, store)
    updated_contents = {"a.csv": SAME_SIZE_CSV, "b.csv": EDGE_CSV}
    write_files(source, updated_contents)
    while not run_with_injected_crash(
        lambda: sync_store(spark, source, store), renames=2
    ):
        assert read_store(spark, store).count() in (11, 23)
    os.rename(source, tmp_path / "unmounted")
    with pytest.raises(FileNotFoundError):
        sync_store(spark, source, store)
    assert_matches_csv_contents(read_store(spark, store), updated_contents)
