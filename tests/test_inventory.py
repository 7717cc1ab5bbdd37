"""Tests for distributed file listing and the file inventory report."""

import os

import pytest
from pyspark.sql import functions as F

from skyledger.quality.inventory import build_inventory
from skyledger.schema import FILE_PATH
from skyledger.sources import files, listing
from skyledger.sources.csv_folder import read_csv
from tests import plain_csv
from tests.invented import EDGE_CASE_FILES, EDGE_CSV, make_csv_line_rows, write_files
from tests.support import assert_same_rows, rows

OVERLAPPING_FILES = {
    "a.csv": "head\nonly here\nonly here\nin three\n \t",
    "b.csv": "other head\nin three\nin three\nb and hidden\n \t",
    "_c/.d.csv": "head\nb and hidden\nin three",
    "e.csv": "only here\nhead\nhead",
    "𝐀.csv": "x\nwide\nx",
    "Ｚ.csv": "y\nwide",
    "_y=1/é.csv": "z\nx",
    "skipped.txt": "head\nonly here",
    "not packed.gz": "plain\ntext",
}


def test_large_directory_tree_is_listed_in_parallel_without_driver_walk(
    spark, tmp_path, monkeypatch
):
    names = [
        f"{a}/_{b}/{c}/{a + b + c}.csv"
        for a in range(4)
        for b in range(3)
        for c in range(2)
    ] + ["top", ".x.crc"]
    root = write_files(tmp_path, {name: name for name in [*names, ".top.crc"]})
    monkeypatch.setattr(listing, "_FOLDERS_PER_TASK", 2)
    monkeypatch.setattr(files, "walk", None)
    result = listing.list_files(spark, root, total=F.sum(listing.SIZE))
    expected = [
        (name, f"file:{root}/{name}", len(name), os.stat(f"{root}/{name}").st_mtime_ns)
        for name in names
    ]
    assert_same_rows(rows(result.rows), expected)
    assert (result.count, result.metrics) == (
        len(names),
        {"total": sum(map(len, names))},
    )
    assert result.parts.rdd.getNumPartitions() > 4


def test_lists_and_loads_from_hadoop_only_filesystem(spark, tmp_path, settings):
    settings(
        "fs.viewfs.mounttable.archive.link./raw",
        f"file://{write_files(tmp_path, EDGE_CASE_FILES)}",
    )
    source = "viewfs://archive/raw"
    assert_same_rows(
        rows(build_inventory(spark, source).files),
        plain_csv.build_file_report(make_csv_line_rows(EDGE_CASE_FILES)),
    )
    assert read_csv(spark, source).count() == len(
        list(plain_csv.parse_typed_records(make_csv_line_rows(EDGE_CASE_FILES)))
    )


def test_digests_match_only_for_identical_content(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_DIGEST_BLOCK_BYTES", 4)
    texts = ["", "aaaa", "aaaaaaaa", "aaaabbbb", "bbbbaaaa", "aaaabbbbc", "aaaabbbbd"]
    root = write_files(
        tmp_path,
        {f"{subdir}/{i}": text for i, text in enumerate(texts) for subdir in "xy"},
    )
    result = rows(
        listing.with_digests(listing.list_files(spark, root).rows),
        FILE_PATH,
        listing.DIGEST,
    )
    assert len(result) == 2 * len(texts)
    assert (
        len({(path[2:], digest) for path, digest in result})
        == len({digest for _, digest in result})
        == len(texts)
    )


def test_report_matches_pairwise_file_comparison(
    spark, either_size, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "4096")
    long_text = "\n".join(f"record {i % 700}" for i in range(1_000))
    contents = (
        EDGE_CASE_FILES
        | OVERLAPPING_FILES
        | {"long.csv": long_text, "_long.csv": long_text[:6_000]}
    )
    source = write_files(tmp_path / "in [1]", contents | {"empty.csv": ""})
    inventory = build_inventory(spark, source)
    expected = [
        *plain_csv.build_file_report(make_csv_line_rows(contents)),
        ("empty.csv", True, 0, 0, 0, 0, None),
    ]
    assert_same_rows(rows(inventory.files), expected)
    assert (inventory.read, inventory.skipped) == (15, 5)
    record_counts = read_csv(spark, source, with_path=True).groupBy(FILE_PATH).count()
    assert_same_rows(
        rows(record_counts), [(row[0], row[4]) for row in expected if row[4]]
    )


def test_inventory_allows_directory_without_csv_files_but_raises_if_missing(
    spark, tmp_path
):
    assert rows(build_inventory(spark, str(tmp_path)).files) == []
    inventory = build_inventory(spark, write_files(tmp_path, {"a.CSV": EDGE_CSV}))
    assert rows(inventory.files, "is_read", "lines", "records") == [(False, 16, 0)]
    with pytest.raises(FileNotFoundError):
        build_inventory(spark, str(tmp_path / "nowhere"))
