"""Helpers for running Python UDFs over text in size-bounded Arrow batches."""

import gc
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Operators allocate arrays about 50 times the batch size, and a few kilobytes even for an empty text.
BATCH_BYTES = 512 << 10
_ROW_OVERHEAD_BYTES = 256

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
_MAX_CACHED_KEY_LENGTH = 64
_WORD_ALIGNED_CHUNK_RE = re.compile(rb"(?s).{1,%d}\S*" % BATCH_BYTES)


class BoundedCache(dict):
    """Memoisation cache for ``compute`` with at most ``limit`` entries. Long keys are not cached.

    When full, it evicts the newest half of its entries, because common words tend to be seen first.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: Any) -> Any:
        value = self.compute(key)
        if len(key) <= _MAX_CACHED_KEY_LENGTH:
            if len(self) >= self.limit:
                for _ in range(self.limit // 2):
                    self.popitem()
            self[key] = value
        return value


def as_bytes(text: str | Column = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return contiguous row slices of about ``target_bytes`` of text each. Individual texts are never split."""
    row_bytes = (
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def cut_between_words(text: bytes) -> list[bytes]:
    """Split a text at word boundaries into one or more chunks of about ``BATCH_BYTES``."""
    return _WORD_ALIGNED_CHUNK_RE.findall(text) or [b""]


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup a task's rows into tables with about ``target_bytes`` of ``text``, regardless of input batch size."""
    buffered, remaining_bytes = [], target_bytes
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], min(target_bytes, BATCH_BYTES))
    ):
        buffered.append(chunk)
        remaining_bytes -= pc.sum(
            pc.binary_length(chunk["text"])
        ).as_py() + _ROW_OVERHEAD_BYTES * len(chunk)
        if remaining_bytes <= 0:
            yield pa.Table.from_batches(buffered)
            buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def apply_text_udf(
    make_batch_fn: Callable[[], Callable[..., pa.Array]],
    data_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply an Arrow UDF to the binary column ``text`` in size-bounded batches.

    Each task calls ``make_batch_fn`` once. The returned function receives a list of texts, plus one list for
    each of the ``extra_columns``, and returns one value per row.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slices(columns[0]):
                yield batch_fn(*(column[row_slice].to_pylist() for column in columns))
        # Python workers are reused across jobs, so release the memory now.
        del batch_fn
        gc.collect()

    limit_arrow_batch_size(SparkSession.active())
    inputs = (
        column.alias(f"input_{i}") for i, column in enumerate([text, *extra_columns])
    )
    return F.arrow_udf(process_batches, data_type)(F.struct(*inputs))


def temp_column_name() -> str:
    """Generate a unique temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of ``struct_col`` to ``df`` as top-level columns."""
    temp_name = temp_column_name()
    fields = {name: F.col(temp_name)[name] for name in field_names}
    return df.withColumn(temp_name, struct_col).withColumns(fields).drop(temp_name)


def make_struct_array(**fields: Any) -> pa.StructArray:
    """Build an Arrow struct array from the given named arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def make_list_array(offsets: np.ndarray, values: Any) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
