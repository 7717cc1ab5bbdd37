"""Line-by-line reference implementation of the CSV parsing rules, using Python's csv module."""

import csv
import re
from collections import Counter, defaultdict
from datetime import datetime

from skyledger.schema import (
    CARGO,
    FILE_PATH,
    LINE_BYTES,
    LINE_NO,
    PASSENGERS,
    STAGE_CODE,
    STAGE_TYPES,
)


def split(line):
    return next(csv.reader([line]))


def group_lines_by_file(lines):
    """Map each CSV file path to its header and its non-empty data lines as (line number, text) pairs."""
    lines_by_file = defaultdict(list)
    for row in lines:
        if row[FILE_PATH].endswith(".csv"):
            lines_by_file[row[FILE_PATH]].append(
                (row[LINE_NO], row[LINE_BYTES].decode("iso-8859-1"))
            )
    return {
        path: (min(file_lines)[1], [line for line in sorted(file_lines)[1:] if line[1]])
        for path, file_lines in lines_by_file.items()
    }


def cast_value(text, data_type):
    if not text or data_type == "string":
        return text or None
    if data_type == "double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
            else None
        )
    if data_type == "timestamp_ntz":
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    limit = 2 ** (31 if data_type == "int" else 63)
    int_match = re.fullmatch(r"([+-]?\d+)(\.0*)?", text)
    return (
        int(int_match[1]) if int_match and -limit <= int(int_match[1]) < limit else None
    )


def parse_typed_records(lines):
    """Yield each record with its file path, casting schema columns and leaving the rest as strings."""
    for path, (header, data_lines) in group_lines_by_file(lines).items():
        for _, line in data_lines:
            fields = dict.fromkeys(STAGE_TYPES) | dict(zip(split(header), split(line)))
            values = {
                name: cast_value(text, STAGE_TYPES.get(name, "string"))
                for name, text in fields.items()
            }
            yield {FILE_PATH: path} | values


def clean_records(lines):
    return [
        record | {PASSENGERS: record[PASSENGERS] or 0, CARGO: record[CARGO] or 0.0}
        for record in parse_typed_records(lines)
        if record[STAGE_CODE] in ("0", "2")
    ]


def select_columns(records, columns):
    return [tuple(record.get(name) for name in columns) for record in records]


def build_file_report(lines):
    """Yield each file's path, CSV flag, counts (lines, bytes, records, shared records) and first overlapping file."""
    lines_by_file = defaultdict(list)
    for row in sorted(lines, key=lambda row: row[LINE_NO]):
        lines_by_file[row[FILE_PATH]].append(row[LINE_BYTES])
    csv_records = {
        path: [line for line in file_lines[1:] if max(line, default=0) > 32]
        for path, file_lines in lines_by_file.items()
    }
    csv_records = {
        path: Counter(file_lines)
        for path, file_lines in csv_records.items()
        if path.endswith(".csv")
    }
    for path, file_lines in lines_by_file.items():
        record_counts = csv_records.get(path, Counter())
        overlapping_paths = [
            other
            for other in csv_records
            if other != path and csv_records[other].keys() & record_counts.keys()
        ]
        shared_count = sum(
            count
            for line, count in record_counts.items()
            if any(line in csv_records[other] for other in overlapping_paths)
        )
        yield path, path in csv_records, len(file_lines), sum(
            map(len, file_lines)
        ), record_counts.total(), shared_count, min(overlapping_paths, default=None)
