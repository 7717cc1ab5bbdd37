from collections import Counter
from pathlib import Path

import pytest

from skyledger.sources import compaction, swap
from skyledger.sources.compaction import (
    CompactionResult,
    compact,
    count_files_by_folder,
)
from skyledger.sources.store import (
    StoreError,
    append_to_store,
    describe_store,
    read_store,
    write_store,
)
from tests.support import (
    assert_same_rows,
    snapshot_data_files,
    rows,
    run_with_injected_crash,
)


def make_batch_df(spark, start, stop, num_partitions, partition_expr="'a/b %'"):
    ids_df = spark.range(start, stop, numPartitions=num_partitions)
    return ids_df.selectExpr(
        "id div 2 AS id", f"{partition_expr} AS part", "md5(string(id div 2)) AS text"
    )


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with two small files in one partition and a single file in another."""
    path = str(tmp_path / "in [1]")
    write_store(
        make_batch_df(spark, 0, 4, 1, "IF(id < 2, 'a/b %', 'done')"),
        path,
        partition_by=["part"],
    )
    append_to_store(make_batch_df(spark, 4, 8, 1), path)
    return path


def test_merges_small_files_and_leaves_others_unchanged(spark, store):
    append_to_store(make_batch_df(spark, 8, 20, 3, "string(NULL)"), store)
    original_df = read_store(spark, store)
    single_file_snapshot = snapshot_data_files(f"{store}/part=done")
    expected = rows(original_df)
    result = compact(spark, store)
    assert (result.files_replaced, result.files_written) == (5, 2)
    assert (
        rows(count_files_by_folder(spark, store), "files") == [(1,)] * 3
        and snapshot_data_files(f"{store}/part=done") == single_file_snapshot
    )
    assert (
        read_store(spark, store).dtypes == original_df.dtypes
        and describe_store(spark, store).rows == 20
    )
    assert_same_rows(rows(read_store(spark, store)), expected)

    compacted_files = snapshot_data_files(store)
    stale_folders = swap.list_stale_folders(spark, store)
    assert compact(spark, store) == CompactionResult()
    assert (snapshot_data_files(store), swap.list_stale_folders(spark, store)) == (
        compacted_files,
        stale_folders,
    )


def test_compacts_to_target_size_in_bounded_batches_and_skips_large_files(
    spark, either_size, tmp_path
):
    path = str(tmp_path / "store")
    target_bytes = 30_000
    write_store(make_batch_df(spark, 0, 2_000, 1), path, max_files=1, cluster_by=["id"])
    large_files = snapshot_data_files(path)
    append_to_store(make_batch_df(spark, 2_000, 4_000, 40), path)
    result = compact(spark, path, target_bytes, files_per_step=25)
    sizes = [size for size, _ in snapshot_data_files(path).values()]
    assert (
        large_files.items() < snapshot_data_files(path).items()
        and result.files_replaced >= 40
    )
    assert (
        sum(size < target_bytes / 2 for size in sizes) <= 1
        and sorted(sizes)[-2] <= 1.5 * target_bytes
    )
    assert Counter(rows(spark.read.parquet(path))) == Counter(
        rows(make_batch_df(spark, 0, 4_000, 1))
    )


def test_crash_at_any_step_does_not_lose_or_duplicate_rows(spark, store):
    expected = rows(read_store(spark, store))
    crash_count = 0
    assert not run_with_injected_crash(lambda: compact(spark, store), renames=0)
    while True:
        assert_same_rows(rows(read_store(spark, store)), expected)
        # External readers may treat the directory as complete whenever the _SUCCESS marker exists.
        if Path(store, "_SUCCESS").exists():
            assert spark.read.parquet(store.replace("[", r"\[")).count() == len(
                expected
            )
        if run_with_injected_crash(lambda: compact(spark, store), renames=1):
            break
        crash_count += 1
    assert crash_count == 8 and len(snapshot_data_files(store)) == 2
    assert_same_rows(rows(read_store(spark, store)), expected)


def test_rejects_rewritten_files_with_missing_rows(spark, store, monkeypatch):
    files_before = snapshot_data_files(store)
    original_rewrite = compaction.rewrite_files

    def rewrite_with_row_loss(spark, path, names, transform, **options):
        original_rewrite(
            spark, path, names, lambda df: transform(df).limit(5), **options
        )

    monkeypatch.setattr(compaction, "rewrite_files", rewrite_with_row_loss)
    with pytest.raises(StoreError, match="by -1"):
        compact(spark, store)
    assert snapshot_data_files(store) == files_before


def test_compaction_requires_complete_store(spark, tmp_path):
    make_batch_df(spark, 0, 4, 2).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(FileNotFoundError):
        compact(spark, str(tmp_path / "plain"))
    write_store(
        make_batch_df(spark, 0, 0, 1), str(tmp_path / "empty"), partition_by=["part"]
    )
    assert compact(spark, str(tmp_path / "empty")) == CompactionResult()
