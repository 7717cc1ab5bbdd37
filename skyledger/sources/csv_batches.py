"""Vectorized mapping of CSV fields to column names, and selection of example values for type inference.

Row-wise, both would need interpreted evaluation for every field. In an Arrow batch, each column is moved in a single
operation, and a few representative values are enough to infer its type.
"""

import sys
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame

from skyledger.functions.fields import SAME_TYPE_PATTERNS
from skyledger.functions.packing import PACKED_COLUMN, unpack_columns
from skyledger.sources.csv_layouts import LAYOUT, Layouts

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXAMPLES = "examples"

_KEEP_FLAG = "kept"
_MAX_DISTINCT_EXAMPLES = 32


def unpack_fields_by_name(
    records: DataFrame,
    layouts: Layouts,
    keep_condition: Column,
    extra_columns: Sequence[str],
    columns_to_infer: Collection[str],
) -> DataFrame:
    """Unpack the ``packed`` fields of records matching ``keep_condition`` into ``text_0``, ``text_1``, etc. by name.

    ``extra_columns`` are passed through. The output also includes rows with only ``examples`` set: a list of values
    per column, empty unless the column is in ``columns_to_infer``. A type fits all of a column's examples if and only
    if it fits that column's values in all records, including those filtered out.
    """
    width = layouts.width
    positions = layouts.positions()
    infer_flags = [name in columns_to_infer for name in layouts.names]
    output_names = [
        *extra_columns,
        *(f"text_{index}" for index in range(len(infer_flags))),
    ]

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layout_keys = pc.unique(batch[LAYOUT])
            for key in layout_keys:
                layout_batch = (
                    batch
                    if len(layout_keys) == 1
                    else batch.filter(pc.equal(batch[LAYOUT], key))
                )
                fields = unpack_columns(layout_batch[PACKED_COLUMN], width)
                null_column = pa.nulls(len(layout_batch), fields[0].type)
                text_columns = [
                    null_column if position is None else fields[position]
                    for position in positions[key.as_py()]
                ]
                output_batch = pa.record_batch(
                    [*(layout_batch[name] for name in extra_columns), *text_columns],
                    names=output_names,
                ).filter(layout_batch[_KEEP_FLAG])
                example_values = [
                    _select_example_values(values) if should_infer else []
                    for values, should_infer in zip(text_columns, infer_flags)
                ]
                examples = pa.array(
                    [example_values], pa.list_(pa.list_(null_column.type))
                )
                yield output_batch.append_column(
                    EXAMPLES, pa.nulls(len(output_batch), examples.type)
                )
                yield pa.record_batch(
                    [*[null_column[:1]] * len(output_names), examples],
                    names=[*output_names, EXAMPLES],
                )

    schema = ", ".join(
        [
            *(f"{name} string" for name in output_names),
            f"{EXAMPLES} array<array<string>>",
        ]
    )
    return records.select(
        LAYOUT, PACKED_COLUMN, keep_condition.alias(_KEEP_FLAG), *extra_columns
    ).mapInArrow(unpack_batches, schema)


def _select_example_values(values: pa.Array) -> list[str]:
    """Return the distinct non-null values. While there are too many, keep only one match per type pattern."""
    remaining = pc.unique(values).drop_null()
    examples = []
    for pattern in SAME_TYPE_PATTERNS:
        if len(remaining) > _MAX_DISTINCT_EXAMPLES:
            match_mask = pc.match_substring_regex(remaining, rf"\A(?:{pattern})\z")
            examples += remaining.filter(match_mask)[:1].to_pylist()
            remaining = remaining.filter(pc.invert(match_mask))
    return examples + remaining.to_pylist()
