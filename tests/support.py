"""Test helpers for comparing Spark results with Python and SQL reference implementations."""

import inspect
import itertools
import math
import re
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.schema import STAGE_CODE
from skyledger.sources import files
from tests.invented import SCHEMAS


def rows(df, *columns):
    """Collect rows as tuples, in the order Spark returns them."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def records(df):
    return df.toArrow().to_pylist()


def read_table_records(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def read_commercial_stages(data_dir):
    return [
        row
        for row in read_table_records(data_dir, "flight_stages")
        if row[STAGE_CODE] in ("0", "2")
    ]


def comparable(row):
    """Return a sortable, hashable row key, with NaNs equal and floats rounded to six significant digits."""
    return tuple(
        (
            value is None,
            f"{value + 0.0:.6g}" if isinstance(value, float) else str(value),
        )
        for value in row
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual = sorted(actual, key=comparable)
    expected = sorted(expected, key=comparable)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} is not {wanted}"


def _same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return (math.isnan(got) and math.isnan(wanted)) or math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=1e-9
        )
    return got == wanted and type(got) is type(wanted)


def sql_path(query):
    """Return the path of a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def run_sql(path, data_dir):
    """Run a SQL file in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    cursor = connection.execute(Path(path).read_text(encoding="utf-8"))
    return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(spark, query, data_dir):
    result_df = query(spark, data_dir)
    columns, expected = run_sql(sql_path(query), data_dir)
    assert result_df.columns == columns
    assert_same_rows(rows(result_df), expected)


def executed_plan(df):
    """Run the query and return its physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def capture_executed_plans(spark, action):
    """Return the final physical plans of all queries run by ``action``, including those for checkpoints."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        jvm_executions = status_store.executionsList()
        return [jvm_executions.apply(index) for index in range(jvm_executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    action()
    plans = [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_execution_id
    ]
    return "\n".join(map(without_initial_plans, plans))


def without_initial_plans(plan):
    """Strip the initial query and subquery plans that AQE replaced."""
    output_lines, skip_depth = [], None
    for line in plan.splitlines():
        depth = re.search(r"[^ :+-]|$", line).start()
        if skip_depth is not None and depth < skip_depth:
            skip_depth = None
        if skip_depth is None and "== Initial Plan ==" in line:
            skip_depth = depth
        if skip_depth is None:
            output_lines.append(line)
    return "\n".join(output_lines)


def snapshot_data_files(folder):
    """Return the size and modification time of each Parquet file, for detecting rewrites."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*.parquet")
    }


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(record_name):
    """Simulate a crash after data files are written, before writing a record whose path contains ``record_name``."""
    original_write_record = files.write_record

    def write_or_crash(spark, path, record, **options):
        if record and record_name in path:
            raise Stopped(path)
        original_write_record(spark, path, record, **options)

    with patch.object(files, "write_record", write_or_crash), pytest.raises(
        (Stopped, StreamingQueryException)
    ):
        yield


def run_with_injected_crash(job, renames):
    """Run a job, allowing ``renames`` rename operations and crashing before the next. Return whether it completed."""
    original_move = files.move
    rename_counter = itertools.count()

    def move_or_crash(spark, targets):
        for source, target in targets.items():
            if files.exists(spark, source) and next(rename_counter) == renames:
                raise Stopped(source)
            original_move(spark, {source: target})

    with patch.object(files, "move", move_or_crash):
        try:
            job()
        except Stopped:
            return False
    return True
