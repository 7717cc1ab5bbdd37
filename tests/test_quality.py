import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from skyledger.quality import csv_audit, profile, queries, validation
from skyledger.schema import (
    ANALYSIS_COLUMNS,
    CARGO,
    FILE_PATH,
    LINE_BYTES,
    LINE_NO,
    MONTH,
    PASSENGERS,
    STAGE_TYPES,
    YEAR,
)
from skyledger.sources import tables
from skyledger.sources.csv_folder import read_lines
from tests import plain_csv
from tests.invented import (
    EDGE_CASE_FILES,
    make_csv_line_rows,
    make_df,
    make_stage,
    write_files,
)
from tests.support import (
    assert_same_rows,
    capture_executed_plans,
    rows,
    read_table_records,
)


def make_csv_lines_df(spark, contents):
    return make_df(spark, make_csv_line_rows(contents), "stage_csv_lines")


def reference_inferred_type(values):
    def matches_format(value, pattern):
        try:
            return datetime.strptime(value, pattern).strftime(pattern) == value
        except ValueError:
            return False

    type_checks = {
        "int": lambda value: re.fullmatch(r"[+-]?\d+", value)
        and -(2**31) <= int(value) < 2**31,
        "bigint": lambda value: re.fullmatch(r"[+-]?\d+", value)
        and -(2**63) <= int(value) < 2**63,
        "double": lambda value: plain_csv.cast_value(value, "double") is not None,
        "boolean": lambda value: value.lower() in ("true", "false"),
        "date": lambda value: matches_format(value, "%Y-%m-%d"),
        "timestamp": lambda value: matches_format(value, "%Y-%m-%d")
        or matches_format(value, "%Y-%m-%d %H:%M:%S"),
    }
    return next(
        (
            name
            for name, check in type_checks.items()
            if values and all(map(check, set(values)))
        ),
        "string",
    )


def reference_rejection_reason(header, line):
    names = plain_csv.split(header)
    fields = plain_csv.split(line)
    if plain_csv.split(line + ",end")[-1] != "end":
        return "bad_quotes"
    if len(fields) != len(names):
        return "too_few_fields" if len(fields) < len(names) else "too_many_fields"
    patterns = {CARGO: r"-?\d+(\.\d+)?"} | dict.fromkeys(
        [PASSENGERS, YEAR, MONTH], r"-?\d+(\.0+)?"
    )
    invalid = [
        name
        for name, text in zip(names, fields)
        if text and not re.fullmatch(patterns.get(name, ".*"), text)
    ]
    return "bad_number" if invalid else None


def test_header_check_matches_python_reference(spark, data_dir):
    files = plain_csv.group_lines_by_file(
        read_table_records(data_dir, "stage_csv_lines")
    )
    header_counts = Counter(header for _, (header, _) in sorted(files.items()))
    expected = [
        (
            path,
            len(plain_csv.split(header)),
            len(data_lines),
            ",".join(sorted(set(ANALYSIS_COLUMNS) - set(plain_csv.split(header)))),
            header == header_counts.most_common(1)[0][0],
        )
        for path, (header, data_lines) in files.items()
    ]
    assert_same_rows(rows(queries.csv_header_check(spark, data_dir)), expected)


def test_most_common_header_tie_is_broken_by_first_path(spark):
    result = csv_audit.check_headers(
        make_csv_lines_df(
            spark, {"b.csv": "a", "a.csv": '"z, ""z""",', "c.csv": "\nx"}
        ),
        ['z, "z"'],
    )
    assert_same_rows(
        rows(result),
        [
            ("a.csv", 2, 0, "", True),
            ("b.csv", 1, 0, 'z, "z"', False),
            ("c.csv", 1, 1, 'z, "z"', False),
        ],
    )


def test_inferred_schema_matches_python_reference(spark, data_dir):
    file_counts, values = Counter(), defaultdict(list)
    for header, data_lines in plain_csv.group_lines_by_file(
        read_table_records(data_dir, "stage_csv_lines")
    ).values():
        names = plain_csv.split(header)
        file_counts.update(names)
        for _, line in data_lines:
            for name, text in zip(names, plain_csv.split(line)):
                values[name] += [text] if text else []
    expected = [
        (name, reference_inferred_type(values[name]), count, len(values[name]))
        for name, count in file_counts.items()
    ]
    assert_same_rows(rows(queries.csv_infer_schema(spark, data_dir)), expected)


def test_single_incompatible_value_widens_inferred_type(spark):
    # Synthetic values at and just beyond the boundary of each type.
    edge_values = [
        "2147483647",
        "-2147483648",
        "2147483648",
        "0000000000001",
        "1.",
        "1e5",
        " 1",
        "NaN",
        "true",
        "2020-01-01",
    ]
    edge_values += [
        "2021-02-29",
        "2020-1-1",
        "2020-01-01 24:00:00",
        "2020-01-01T00:00:00",
        "-",
        "1d",
    ]
    header = ",".join(f"c{index}" for index in range(2 * len(edge_values)))
    base_values = ["1"] * len(edge_values) + ["2020-01-01"] * len(edge_values)
    result = csv_audit.infer_schema(
        make_csv_lines_df(
            spark,
            {
                "a.csv": f"{header}\n{','.join(base_values)}",
                "b.csv": f"{header}\n{','.join(edge_values * 2)}",
            },
        )
    )
    expected = {
        f"c{index}": reference_inferred_type(pair)
        for index, pair in enumerate(zip(base_values, edge_values * 2))
    }
    assert dict(rows(result, "column_name", "data_type")) == expected


def test_strict_load_matches_python_reference(spark, data_dir, tmp_path):
    lines = read_table_records(data_dir, "stage_csv_lines")
    malformed = [
        (path, line_no, line.encode("iso-8859-1"), reason)
        for path, (header, data_lines) in plain_csv.group_lines_by_file(lines).items()
        for line_no, line in data_lines
        if (reason := reference_rejection_reason(header, line))
    ]
    malformed_keys = {row[:2] for row in malformed}
    accepted = list(
        plain_csv.parse_typed_records(
            row for row in lines if (row[FILE_PATH], row[LINE_NO]) not in malformed_keys
        )
    )

    result = csv_audit.load_strict(
        tables.read_csv_lines(spark, data_dir), str(tmp_path)
    )
    assert_same_rows(
        rows(result.quarantined, FILE_PATH, LINE_NO, LINE_BYTES, "reason"), malformed
    )
    assert_same_rows(
        rows(result.accepted, FILE_PATH, *STAGE_TYPES),
        plain_csv.select_columns(accepted, [FILE_PATH, *STAGE_TYPES]),
    )
    assert (result.accepted_records, result.quarantined_records) == (
        len(accepted),
        len(malformed),
    )


def test_valid_and_quarantined_rows_are_partitioned_without_sort(spark, tmp_path):
    # Synthetic records; the second of each pair is invalid.
    lines = make_csv_lines_df(
        spark, {"a.csv": f"a,{PASSENGERS}" + "\nx,1\ny,many" * 50}
    )
    stages = make_df(spark, [make_stage(), make_stage(month=13)] * 50)
    plans = capture_executed_plans(
        spark, lambda: csv_audit.load_strict(lines, str(tmp_path / "records"))
    )
    plans += capture_executed_plans(
        spark, lambda: validation.validate(stages, str(tmp_path / "stages"))
    )
    assert plans.count("WriteFiles") == 2 and not re.search(
        r"Sort \[quarantined", plans
    )
    stored_df = spark.read.parquet(str(tmp_path / "records"))
    assert Counter(rows(stored_df, "a", "quarantined")) == {
        ("x", "false"): 50,
        ("y", "true"): 50,
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_quote_validation_matches_csv_parser(spark, tmp_path):
    # Synthetic records with malformed quoting.
    header = f"a,b,{PASSENGERS}"
    lines = [
        '"open,b,1',
        'a,"open"",1',
        'a,b,"',
        '"a,"",",b,1',
        'a"b,c"d,1',
        '"a"b,c,1',
        '"","","1"',
        '",",",",",",","',
    ]
    lines += [
        '"' + '""' * 50_000 + '",b,1',
        " ",
        'a,b,"1,5"',
        "a,b, 1",
        "a,b,+1",
        "a,b,1.",
    ]
    result = csv_audit.load_strict(
        make_csv_lines_df(spark, {"a.csv": "\n".join([header, *lines])}), str(tmp_path)
    )
    expected = [
        (line.encode(), reason)
        for line in lines
        if (reason := reference_rejection_reason(header, line))
    ]
    assert_same_rows(rows(result.quarantined, LINE_BYTES, "reason"), expected)


def test_header_check_supports_csv_folder_input(spark, awkward_dir, tmp_path):
    lines = read_lines(spark, write_files(tmp_path, EDGE_CASE_FILES))
    assert_same_rows(
        rows(csv_audit.check_headers(lines)),
        rows(queries.csv_header_check(spark, awkward_dir)),
    )


def test_every_stage_is_passed_or_quarantined(spark, awkward_dir, tmp_path):
    stages = tables.stages(spark, awkward_dir)
    result = validation.validate(stages, str(tmp_path))
    assert_same_rows(
        rows(result.passed) + rows(result.quarantined, *stages.columns), rows(stages)
    )


@pytest.mark.parametrize(
    ("values", "failed"),
    [
        ({"cargo": float("nan"), "seats": None, "arrived": datetime(2020, 1, 1)}, []),
        (
            {"origin": None, "month": 13, "seats": 0},
            [(["missing_code", "bad_month", "over_capacity"],)],
        ),
    ],
)
def test_quarantined_rows_list_failed_rules(spark, tmp_path, values, failed):
    result = validation.validate(make_df(spark, [make_stage(**values)]), str(tmp_path))
    assert rows(result.quarantined, "failed_rules") == failed


def test_profile_supports_arbitrary_schema(spark):
    df = spark.createDataFrame(
        [(True, 1.0), (None, 1.0)], "`a.b` boolean, position double"
    )
    assert_same_rows(
        rows(profile.profile_columns(df)),
        [("a.b", 2, 1, 1, None), ("position", 2, 0, 1, None)],
    )
