import csv
import io
import itertools
import logging
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from skyledger.preparation.cleaning import clean
from skyledger.schema import (
    FILE_PATH,
    LINE_BYTES,
    LINE_NO,
    NATURE,
    PASSENGERS,
    REMARK,
    STAGE_CODE,
    STAGE_ID,
    STAGE_TYPES,
)
from skyledger.sources import csv_files
from skyledger.sources.csv_folder import read_csv, read_lines
from skyledger.sources.csv_layouts import CsvError, Dialect
from tests import plain_csv
from tests.invented import EDGE_CASE_FILES, EDGE_CSV, make_csv_line_rows, write_files
from tests.support import assert_same_rows, rows

# Cover both read paths: tasks read files in hidden folders directly, and Spark's built-in reader handles the rest.
parametrize_folder_name = pytest.mark.parametrize("folder", ["2020", "_2020"])


def assert_matches_reference_parser(df, contents):
    assert_same_rows(
        rows(df),
        plain_csv.select_columns(
            plain_csv.parse_typed_records(make_csv_line_rows(contents)), df.columns
        ),
    )


def make_numbered_csv(num_rows):
    return f"{STAGE_ID},{REMARK}\n" + "".join(
        f"{number},remark {number}\n" for number in range(num_rows)
    )


@parametrize_folder_name
def test_unions_files_with_different_headers_by_column_name(spark, tmp_path, folder):
    contents = {f"{folder}/{name}": text for name, text in EDGE_CASE_FILES.items()}
    df = read_csv(spark, write_files(tmp_path / "in [1]", contents), with_path=True)
    assert STAGE_TYPES.items() <= dict(df.dtypes).items()
    assert {"extra", "flag", "nothing"} < set(df.columns)
    assert_matches_reference_parser(df, contents)


@parametrize_folder_name
def test_special_characters_round_trip(spark, tmp_path, folder):
    rng = random.Random(5)
    input_rows = [
        ["".join(rng.choices("\",\\ ;#'aéÿ\t", k=rng.randrange(6))) for _ in range(3)]
        for _ in range(3_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["a", "b", "c", "end"], *([*row, "."] for row in input_rows)]
    )
    df = read_csv(
        spark, write_files(tmp_path, {f"{folder}/texts.csv": buffer.getvalue()})
    )
    assert_same_rows(
        rows(df, "a", "b", "c"),
        [tuple(text or None for text in row) for row in input_rows],
    )


def test_header_detection_falls_back_when_arrow_cannot_open_files(
    spark, tmp_path, monkeypatch
):
    original_peek = csv_files._peeked
    null_header = F.lit(None).cast("binary")
    monkeypatch.setattr(
        csv_files,
        "_peeked",
        lambda uris: original_peek(uris).withColumn("header", null_header),
    )
    assert_matches_reference_parser(
        read_csv(spark, write_files(tmp_path, EDGE_CASE_FILES), with_path=True),
        EDGE_CASE_FILES,
    )
    with pytest.raises(CsvError, match="_late.csv"):
        read_csv(spark, write_files(tmp_path, {"_late.csv": EDGE_CSV}))


@parametrize_folder_name
def test_skips_blank_lines_but_keeps_records_equal_to_header(spark, tmp_path, folder):
    source = write_files(
        tmp_path, {f"{folder}/a.csv": f" \n{REMARK}\n\n \t\none\n{REMARK}"}
    )
    assert sorted(rows(read_csv(spark, source, fraction=1 - 1e-12), REMARK)) == [
        (REMARK,),
        ("one",),
    ]


def test_reads_hidden_files_and_logs_file_counts(spark, tmp_path, caplog):
    names = [
        "a.csv",
        "_late.csv",
        "_2020/b.csv",
        ".old/c.csv",
        "d/.e.csv",
        "_y=1/f.csv",
        "_metadata/g.csv",
    ]
    source = write_files(
        tmp_path, {name: f"{STAGE_ID}\n1" for name in [*names, "_SUCCESS", "notes.txt"]}
    )
    with caplog.at_level(logging.INFO, "skyledger"):
        assert sorted(rows(read_csv(spark, source, with_path=True), FILE_PATH)) == [
            (name,) for name in sorted(names)
        ]
    assert "Reading 7 CSV files" in caplog.text and "skipping 2 other" in caplog.text
    assert rows(read_csv(spark, f"{source}/_late.csv", with_path=True), FILE_PATH) == [
        ("_late.csv",)
    ]


def test_single_outlier_determines_inferred_type_regardless_of_sampling(
    spark, tmp_path
):
    source = write_files(
        tmp_path, {"a.csv": "whole,mostly\n" + "1,2\n" * 500 + "1,2.5"}
    )
    for fraction, seed in [(0, 1), (0.02, 1), (0.02, 42), (1, 1)]:
        types = dict(
            read_csv(
                spark, source, fraction=fraction, seed=seed, infer_types=True
            ).dtypes
        )
        assert (types["whole"], types["mostly"]) == ("int", "double")


def test_accepts_single_file_as_source(spark, tmp_path):
    write_files(tmp_path, {"one file.csv": EDGE_CSV, "other.csv": EDGE_CSV})
    assert (
        rows(read_csv(spark, str(tmp_path / "one file.csv"), with_path=True), FILE_PATH)
        == [("one file.csv",)] * 15
    )


@parametrize_folder_name
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_large_file_across_partitions(
    spark, tmp_path, settings, folder, line_end
):
    settings("spark.sql.files.maxPartitionBytes", "4096")
    large_csv = make_numbered_csv(2_000).replace("\n", line_end)
    source = write_files(
        tmp_path,
        {f"{folder}/large.csv": large_csv, "small.csv": f"{REMARK},{STAGE_ID}\nx,-1"},
    )
    df = read_csv(spark, source).withColumn("task", F.spark_partition_id())
    assert sorted(rows(df, STAGE_ID)) == [(number,) for number in range(-1, 2_000)]
    assert len(set(rows(df, "task"))) >= min(6, spark.sparkContext.defaultParallelism)


@parametrize_folder_name
def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, settings, folder
):
    settings("spark.sql.files.maxPartitionBytes", "4096")
    contents = {
        f"{folder}/large.csv": make_numbered_csv(2_000) + "\né",
        "edge.csv": EDGE_CSV,
    }
    expected = [
        (path, line_no, line.encode("iso-8859-1"))
        for path, text in contents.items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]
    assert_same_rows(
        rows(
            read_lines(spark, write_files(tmp_path, contents)),
            FILE_PATH,
            LINE_NO,
            LINE_BYTES,
        ),
        expected,
    )


def test_sampling_is_deterministic_and_excludes_headers(spark, tmp_path):
    source = write_files(
        tmp_path, {f"{index}.csv": make_numbered_csv(200) for index in range(20)}
    )
    sampled_rows = rows(read_csv(spark, source, fraction=0.5), STAGE_ID)
    assert 1_800 < len(sampled_rows) < 2_200 and (None,) not in sampled_rows
    assert_same_rows(
        rows(read_csv(spark, source, fraction=0.5, infer_types=True), STAGE_ID),
        sampled_rows,
    )


@parametrize_folder_name
def test_infers_types_only_for_columns_not_in_schema(spark, tmp_path, folder):
    contents = {
        "types.csv": EDGE_CASE_FILES["types.csv"],
        "codes.csv": f"{STAGE_CODE},{PASSENGERS},count\n02,n/d,7\n0,5,-8",
    }
    write_files(tmp_path / folder, contents)
    df = read_csv(spark, str(tmp_path), infer_types=True)
    inferred_types = {
        "flag": "boolean",
        "day": "date",
        "moment": "timestamp_ntz",
        "ratio": "double",
        "huge": "double",
    }
    assert dict(df.dtypes) == STAGE_TYPES | inferred_types | {
        "nothing": "string",
        "count": "int",
    }
    assert (True, date(2020, 2, 29), datetime(2020, 2, 29), 1.0) in rows(
        df, "flag", "day", "moment", "ratio"
    )
    assert {("02", None, 7), ("0", 5, -8)} < set(
        rows(df, STAGE_CODE, PASSENGERS, "count")
    )


@pytest.mark.parametrize(
    ("codes", "kept_if_inferred"), [("0\n02\n1", 2), ("0.0\n2\n1", 0)]
)
def test_inferring_stage_code_type_changes_which_rows_pass_cleaning(
    spark, tmp_path, codes, kept_if_inferred
):
    source = write_files(tmp_path, {"a.csv": f"{STAGE_CODE}\n{codes}"})
    assert clean(read_csv(spark, source)).count() == 1
    assert (
        clean(read_csv(spark, source, infer_types=True, types={})).count()
        == kept_if_inferred
    )


@parametrize_folder_name
def test_reads_custom_dialect_with_bom_and_crlf(spark, tmp_path, folder):
    content = f"\ufeff{NATURE};{PASSENGERS}\r\n\r\nDoméstica, 𝐀;5\r\n".encode()
    source = write_files(tmp_path, {f"{folder}/a.csv": content})
    df = read_csv(spark, source, dialect=Dialect("utf-8", ";"))
    assert rows(df, NATURE, PASSENGERS) == [("Doméstica, 𝐀", 5)]


@pytest.mark.parametrize(
    "options", [{"encoding": "utf-16"}, {"separator": "||"}, {"separator": '"'}]
)
def test_rejects_unsupported_dialect(options):
    with pytest.raises(ValueError):
        Dialect(**options)


def test_disambiguates_conflicting_column_names(spark, tmp_path):
    source = write_files(
        tmp_path, {"a.csv": "CD_DI,cd_di,,a.`b`,layout,f0,file_path\n1,2,3,4,5,6,7"}
    )
    (record,) = read_csv(spark, source, with_path=True).toArrow().to_pylist()
    expected = {
        "CD_DI_": "1",
        "cd_di": "2",
        "unnamed": "3",
        "a.`b`": "4",
        "layout": "5",
        "f0": "6",
        "file_path_": "7",
    }
    assert expected.items() <= record.items()


@pytest.mark.parametrize(
    "contents",
    [{}, {"notes.txt": "x"}, {"empty.csv": ""}],
    ids=["missing", "other", "empty"],
)
@pytest.mark.parametrize("read", [read_csv, read_lines])
def test_source_without_csv_data_raises_file_not_found(spark, tmp_path, contents, read):
    with pytest.raises(FileNotFoundError, match="No .csv file"):
        read(spark, write_files(tmp_path / "in", contents))


def test_reads_thousands_of_distinct_headers(spark, tmp_path):
    column_orders = itertools.islice(itertools.permutations("abcdefg"), 2_100)
    contents = {
        f"{n}.csv": f"{','.join(columns)}\n{','.join(columns).upper()}"
        for n, columns in enumerate(column_orders)
    }
    assert (
        rows(read_csv(spark, write_files(tmp_path, contents)), *"abcdefg")
        == [tuple("ABCDEFG")] * 2_100
    )


def test_unreadable_file_raises_csv_error(spark, tmp_path):
    with pytest.raises(CsvError, match="Could not read"):
        read_csv(spark, str(tmp_path), only_files=[str(tmp_path / "gone.csv")])
