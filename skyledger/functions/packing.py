"""Packing of a row's string fields into a single binary value for transfer to Arrow.

Spark copies rows field by field at every plan operator. With a hundred fields, that costs more than parsing them.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_COLUMN = "packed"


def pack_columns_expr(column_exprs: Sequence[str]) -> str:
    """Build SQL that joins ``column_exprs`` into the binary column ``packed``, delimited by 0xFF (invalid in UTF-8)."""
    return f"binary(array_join(CAST(array({', '.join(column_exprs)}) AS array<string>), string(X'FF'), '')) AS {PACKED_COLUMN}"


def unpack_columns(packed_values: pa.Array, num_columns: int) -> list[pa.Array]:
    """Split the output of :func:`pack_columns_expr` into ``num_columns`` arrays, converting empty strings to null."""
    string_type = (
        pa.large_string()
        if pa.types.is_large_binary(packed_values.type)
        else pa.string()
    )
    fields = pc.split_pattern(packed_values, b"\xff").flatten().view(string_type)
    if len(fields) != len(packed_values) * num_columns:
        raise ValueError("A packed text is not valid UTF-8.")
    indices = np.arange(len(fields))
    is_empty = pc.binary_length(fields).to_numpy() == 0
    return [
        fields.take(pa.array(indices[i::num_columns], mask=is_empty[i::num_columns]))
        for i in range(num_columns)
    ]
