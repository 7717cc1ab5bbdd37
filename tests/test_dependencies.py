from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from skyledger.operators import contingency
from skyledger.quality import queries
from skyledger.schema import ANALYSIS_COLUMNS
from tests.plain_csv import group_lines_by_file, split
from tests.support import assert_same_rows, rows, read_table_records


def test_column_dependencies_match_python_reference(spark, data_dir):
    csv_files = group_lines_by_file(
        read_table_records(data_dir, "stage_csv_lines")
    ).values()
    records = [
        dict(zip(split(header), split(line)))
        for header, data_lines in csv_files
        for _, line in data_lines
    ]
    expected = []
    for dependent in {name for header, _ in csv_files for name in split(header)} - set(
        ANALYSIS_COLUMNS
    ):
        for determinant in ANALYSIS_COLUMNS:
            counts_by_key, value_counts = defaultdict(Counter), Counter()
            for record in records:
                if record.get(determinant) and record.get(dependent):
                    counts_by_key[record[determinant]][record[dependent]] += 1
                    value_counts[record[dependent]] += 1
            violations = sum(
                counts.total() - max(counts.values())
                for counts in counts_by_key.values()
            )
            baseline = value_counts.total() - max(value_counts.values(), default=0)
            strength = 1 - violations / baseline if baseline else None
            expected.append(
                (
                    determinant,
                    dependent,
                    value_counts.total(),
                    len(counts_by_key),
                    violations,
                    baseline,
                    strength,
                )
            )
    assert_same_rows(rows(queries.csv_column_dependencies(spark, data_dir)), expected)


def test_partial_aggregation_emits_one_row_per_distinct_text():
    chunk = pa.table(
        {
            "a": ["x", "y", None] * 500,
            "b": ["x", None, "x"] * 500,
            "text": ["p", "p", "q"] * 500,
        }
    )
    (partial_counts,) = contingency._count_cells_by_text(
        chunk.columns[:2], chunk.columns[2:]
    )
    assert partial_counts.to_pylist() == [
        {
            "column": 0,
            "text": "p",
            "pairs": [0, 0, 1],
            "keys": ["x", "y", "x"],
            "counts": [500, 500, 500],
        },
        {"column": 0, "text": "q", "pairs": [1], "keys": ["x"], "counts": [500]},
    ]


@pytest.mark.parametrize("cells_in_memory", [0, 40, 10_000])
def test_dependency_stats_are_exact_regardless_of_memory_limit(
    spark, monkeypatch, cells_in_memory
):
    monkeypatch.setattr(contingency, "_CELLS_IN_MEMORY", cells_in_memory)
    monkeypatch.setattr(contingency, "_RECORDS_PER_GROUP", 10)
    df = spark.range(120, numPartitions=4)
    dependent_exprs = ["IF(id < 90, 'common', string(id))", "string(id % 6)", "''"]
    stats_df = contingency.compute_dependency_stats(
        df, ["string(id % 3)", "string(id)"], dependent_exprs, 120
    )
    expected = [
        (0, 120, 3, 30, 30),
        (1, 120, 3, 60, 100),
        (3, 120, 120, 0, 30),
        (4, 120, 120, 0, 100),
    ]
    assert_same_rows(rows(stats_df), expected)
