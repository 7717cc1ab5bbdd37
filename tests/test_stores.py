import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.preparation.cleaning import load_clean
from skyledger.schema import YEAR
from skyledger.sources import swap
from skyledger.sources.store import (
    StoreError,
    DataSize,
    append_to_store,
    describe_store,
    find_store,
    read_attachment,
    read_store,
    write_store,
)
from skyledger.sources.versioned import VersionedTable
from tests.invented import write_files
from tests.support import (
    assert_same_rows,
    executed_plan,
    snapshot_data_files,
    capture_executed_plans,
    rows,
    run_with_injected_crash,
    stopping_before,
)


def numbers(df):
    return sorted(row_id for (row_id,) in rows(df, "id"))


@pytest.mark.parametrize("max_files", [2, 8, 1_000, None])
def test_write_overwrites_store_and_respects_max_files(spark, tmp_path, max_files):
    write_store(spark.range(500, 900), str(tmp_path))
    stored_df = write_store(
        spark.range(100, numPartitions=20), str(tmp_path), max_files=max_files
    )
    assert (
        numbers(stored_df)
        == numbers(spark.read.parquet(str(tmp_path)))
        == list(range(100))
    )
    assert len(snapshot_data_files(tmp_path)) <= (max_files or 20)
    assert (tmp_path / "_SUCCESS").exists()


def test_partitioned_store_preserves_rows_types_and_column_order(
    spark, data_dir, tmp_path, settings
):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    stages = load_clean(spark, data_dir)
    write_store(
        stages.withColumn(YEAR, F.lit(1800)), str(tmp_path), partition_by=[YEAR]
    )
    write_store(stages, str(tmp_path), partition_by=[YEAR])
    stored_df = read_store(spark, str(tmp_path))
    assert stored_df.dtypes == stages.dtypes
    assert_same_rows(rows(stored_df), rows(stages))
    assert len(list(tmp_path.glob(f"{YEAR}=*"))) == len(set(rows(stages, YEAR)))


def test_year_filter_prunes_partitions(spark, awkward_dir, tmp_path):
    stored_df = write_store(
        load_clean(spark, awkward_dir), str(tmp_path), partition_by=[YEAR]
    )
    plan = executed_plan(stored_df.filter(F.col(YEAR) == 2020))
    assert f"PartitionFilters: [isnotnull({YEAR}" in plan


def test_failed_write_raises_without_data_loss_or_orphan_files(spark, tmp_path):
    store_path = str(tmp_path / "store")
    failing_df = spark.range(9).select(F.assert_true(F.col("id") < 8).cast("int"))
    with pytest.raises(StoreError, match="Could not write"):
        write_store(failing_df, store_path, max_files=None)
    with pytest.raises(FileNotFoundError):
        read_store(spark, store_path)

    write_store(spark.range(5), store_path, built_from={"run": 1})
    files_before = snapshot_data_files(tmp_path)
    with pytest.raises(StoreError, match="Could not write"):
        write_store(failing_df, store_path, max_files=None)
    assert (
        numbers(find_store(spark, store_path, {"run": 1}))
        == numbers(spark.read.parquet(store_path))
        == list(range(5))
    )
    assert snapshot_data_files(tmp_path) == files_before


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_overwrite_leaves_complete_table_with_matching_attachment(
    spark, tmp_path, renames
):
    store_path = str(tmp_path / "store")

    def write(count):
        write_store(
            spark.range(count),
            store_path,
            max_files=2,
            attachments={"copy": spark.range(count)},
        )

    write(3)
    assert not run_with_injected_crash(lambda: write(5), renames)
    expected = list(range(3 if renames < 2 else 5))
    assert (
        numbers(read_store(spark, store_path))
        == numbers(read_attachment(spark, store_path, "copy"))
        == expected
    )
    assert describe_store(spark, store_path).rows == len(expected)
    write(7)
    assert numbers(spark.read.parquet(store_path)) == list(range(7))


def test_overwriting_store_from_itself_retains_previous_version(spark, tmp_path):
    store_path = str(tmp_path / "in [1]")
    write_store(write_store(spark.range(4), store_path).filter("id > 1"), store_path)
    (stale_dir,) = swap.list_stale_folders(spark, store_path)
    assert numbers(read_store(spark, store_path)) == [2, 3]
    assert numbers(read_store(spark, f"{stale_dir}/outgoing")) == [0, 1, 2, 3]
    assert read_attachment(spark, store_path, "none") is None


def test_orphaned_staging_dir_is_ignored_and_listed_as_stale(spark, tmp_path):
    # Simulate the partial output of a killed writer.
    write_files(tmp_path, {".store.draft-1/incoming/part-0.parquet": "cut off"})
    assert numbers(write_store(spark.range(2), str(tmp_path / "store"))) == [0, 1]
    assert swap.list_stale_folders(spark, str(tmp_path / "store")) == [
        f"file:{tmp_path}/.store.draft-1"
    ]


def test_append_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    store_path = str(tmp_path / "in [1]")
    write_store(
        spark.range(2).selectExpr("id", "'a b' AS part"),
        store_path,
        partition_by=["part"],
    )
    files_before = snapshot_data_files(store_path)
    append_to_store(spark.range(2, 3).selectExpr("'new' AS extra", "id"), store_path)
    assert sorted(rows(read_store(spark, store_path))) == [
        (0, "a b", None),
        (1, "a b", None),
        (2, None, "new"),
    ]
    assert (
        files_before.items() < snapshot_data_files(store_path).items()
        and describe_store(spark, store_path).rows == 3
    )
    with pytest.raises(StoreError, match="columns of"):
        append_to_store(spark.range(1).selectExpr("0.5D AS id"), store_path)


def test_file_count_scales_with_data_size_and_clustering_enables_row_group_skipping(
    spark, tmp_path
):
    source_df = spark.range(120_000, numPartitions=60).selectExpr(
        "md5(string(id)) AS text", f"int(id % 25) AS {YEAR}"
    )
    size_options = {"volume": DataSize(120_000, 4_000_000), "file_bytes": 200_000}
    assert (
        write_store(
            source_df, str(tmp_path), max_files=None, cluster_by=[YEAR], **size_options
        ).count()
        == 120_000
    )
    assert len(snapshot_data_files(tmp_path)) == max(
        20, min(60, spark.sparkContext.defaultParallelism)
    )
    footers = list(map(pq.read_metadata, snapshot_data_files(tmp_path)))
    year_stats = [
        footer.row_group(n).column(1).statistics
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert sum(stats.min <= 20 and stats.max >= 18 for stats in year_stats) < 0.4 * len(
        year_stats
    )


def test_clustering_large_table_into_few_files_enables_row_group_skipping_without_sort(
    spark, tmp_path
):
    year_expr = f"IF(id % 2 = 0, NULL, int(id % 25)) AS {YEAR}"
    source_df = spark.range(120_000, numPartitions=4).selectExpr(
        "md5(string(id div 50)) AS text", year_expr
    )
    write_options = {
        "max_files": 4,
        "cluster_by": [YEAR],
        "volume": DataSize(120_000, 4_000_000),
        "file_bytes": 200_000,
    }
    plans = capture_executed_plans(
        spark, lambda: write_store(source_df, str(tmp_path), **write_options)
    )
    assert f"Sort [{YEAR}" not in plans
    stored_df = read_store(spark, str(tmp_path))
    assert stored_df.count() == 120_000 and stored_df.exceptAll(source_df).isEmpty()
    footers = list(map(pq.read_metadata, snapshot_data_files(tmp_path)))
    assert len(footers) == 4 and max(footer.num_rows for footer in footers) < 45_000
    year_stats = [
        footer.row_group(n).column(1).statistics
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    min_max_stats = [stats for stats in year_stats if stats.has_min_max]
    assert sum(
        stats.min <= 20 and stats.max >= 18 for stats in min_max_stats
    ) < 0.4 * len(min_max_stats)


@pytest.mark.parametrize(
    ("name", "target"),
    [
        ("notes.txt", "notes.txt"),
        *(
            (name, "")
            for name in (
                "notes.txt",
                "airports.parquet",
                "ano=2020/raw.csv",
                "_late.csv",
                "part-1.csv",
            )
        ),
    ],
)
def test_write_refuses_to_overwrite_non_store_path(spark, tmp_path, name, target):
    write_files(tmp_path, {name: "the only copy"})
    with pytest.raises(StoreError, match="Refusing"):
        write_store(spark.range(1), str(tmp_path / target))
    assert (tmp_path / name).read_text() == "the only copy"


def test_commit_rewrites_only_target_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, F.col("id") % 3)
    table.commit(spark.range(9))
    files_before = snapshot_data_files(tmp_path)
    table.commit(spark.range(30, 31), slices=[0, 1])
    reopened = VersionedTable(spark, tmp_path, F.col("id") % 3)
    assert numbers(reopened.read()) == [2, 5, 8, 30]
    assert numbers(reopened.read([1])) == []
    assert files_before.items() < snapshot_data_files(tmp_path).items()
    assert (
        reopened.superseded_folders()
        == sorted({str(path.parent) for path in files_before})[:2]
    )


def test_commit_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, F.col("id") % 3)
    with pytest.raises(ValueError, match="not being replaced"):
        table.commit(spark.range(9), slices=[0])
    assert not table.exists()


def test_interrupted_commit_preserves_previous_version(spark, tmp_path):
    VersionedTable(spark, tmp_path).commit(spark.range(2), source="feed", number=1)
    with stopping_before("commits/"):
        VersionedTable(spark, tmp_path).commit(spark.range(5), source="feed", number=2)
    # Simulate a truncated commit record left by a killed writer.
    write_files(tmp_path, {"commits/0000000002.json": '{"version": 2, "fol'})
    table = VersionedTable(spark, tmp_path)
    assert (
        numbers(table.read()),
        table.has_applied("feed", 1),
        table.has_applied("feed", 2),
    ) == ([0, 1], True, False)
    table.commit(spark.range(3))
    assert numbers(VersionedTable(spark, tmp_path).read()) == [0, 1, 2]


def test_commit_detects_concurrent_writer(spark, tmp_path):
    stale_writer = VersionedTable(spark, tmp_path)
    VersionedTable(spark, tmp_path).commit(spark.range(1))
    with pytest.raises(RuntimeError, match="Another job"):
        stale_writer.commit(spark.range(2))
    assert numbers(VersionedTable(spark, tmp_path).read()) == [0]
