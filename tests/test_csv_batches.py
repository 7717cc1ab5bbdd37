"""Types inferred from a few representative values per batch must match those inferred from all values."""

import pyarrow as pa

from skyledger.functions import fields
from skyledger.sources import csv_batches
from skyledger.sources.csv_folder import read_csv
from tests.invented import write_files
from tests.support import rows


def test_selects_one_example_per_value_pattern():
    values = pa.array([*map(str, range(10_000)), None, "2147483648", "1e3"])
    assert csv_batches._select_example_values(values) == ["0", "2147483648", "1e3"]


def test_values_matching_same_pattern_have_same_compatible_types(spark):
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in (1582, 1900, 2020)
        for month in range(14)
        for day in range(33)
    ]
    timestamps = [
        f"2018-11-04 {time}"
        for time in ("00:30:00", "23:59:59", "24:00:00", "00:60:00", "00:00:60")
    ]
    numbers = [
        sign + digit * length
        for sign in ("", "+", "-")
        for digit in "019"
        for length in range(1, 22)
    ]
    other_values = [
        "true",
        "FALSE",
        "t",
        "falsely",
        "Não",
        ":",
        "é",
        "NaN",
        "Infinity",
        "1.5",
        "-0.0",
        "9" * 400 + ".0",
    ]
    values_df = spark.createDataFrame(
        pa.table({"text": dates + timestamps + numbers + other_values})
    )
    mask_expr = fields.compatible_types_mask("text")
    mask_count_exprs = (
        f"count(DISTINCT IF({fields.full_match_expr('text', pattern)}, mask, NULL))"
        for pattern in fields.SAME_TYPE_PATTERNS
    )
    assert rows(
        values_df.selectExpr("text", f"{mask_expr} AS mask").selectExpr(
            *mask_count_exprs
        )
    ) == [(1,) * len(fields.SAME_TYPE_PATTERNS)]


def test_unsampled_outlier_among_distinct_values_determines_inferred_type(
    spark, tmp_path
):
    # Synthetic records. The last one contains an invalid date and an invalid hour.
    typical_lines = [
        f"{n},{n},{n},{n}-01-31,{n}-01-31,{n}-01-31 10:00:00" for n in range(1900, 2000)
    ]
    outlier_line = "1,2147483648,1e3,2020-02-29,2021-02-29,2020-01-31 24:00:00"
    source = write_files(
        tmp_path, {"a.csv": "\n".join(["a,b,c,d,e,f", *typical_lines, outlier_line])}
    )
    types = dict(read_csv(spark, source, fraction=0, infer_types=True).dtypes)
    assert [types[name] for name in "abcdef"] == [
        "int",
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
