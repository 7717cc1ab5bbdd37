"""Exact contingency table statistics for many pairs of string columns.

Exploding to one row per record and pair would multiply the input by hundreds. Instead, each task pre-aggregates
its records as arrays and emits one row per distinct text value, with the keys it co-occurs with. All counts for
a text value are then shuffled to one group, which emits only the marginals that the statistics need.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.packing import PACKED_COLUMN, pack_columns_expr, unpack_columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 64 << 20
_RECORDS_PER_GROUP = 100_000
_CELLS_IN_MEMORY = 2_000_000


def compute_dependency_stats(
    records: DataFrame, keys: Sequence[str], texts: Sequence[str], count: int
) -> DataFrame:
    """Return functional dependency statistics for each ``pair`` of SQL expressions from ``keys`` and ``texts``.

    Pairs are numbered in key-major order, and a pair with no ``records`` that have both values is omitted.
    ``exceptions`` counts the records that differ from the most frequent text for each of the ``distinct_keys``, and
    ``baseline_exceptions`` those that differ from the most frequent text overall. ``count`` is the approximate
    number of records and only affects partitioning. Empty strings are treated as null.
    """
    col_names = list(map(str, range(len(keys) + len(texts))))
    limit = _CELLS_IN_MEMORY

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(
            pa.record_batch(
                unpack_columns(batch[PACKED_COLUMN], len(col_names)), names=col_names
            )
            for batch in batches
        ):
            yield from _count_cells_by_text(
                chunk.columns[: len(keys)], chunk.columns[len(keys) :]
            )

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _merge_cell_counts(batches, limit):
            yield from cells.select(
                ["pair", "key", "text", "total", "commonest"]
            ).to_batches()

    cells = (
        records.filter(F.lit(bool(keys and texts)))
        .selectExpr(pack_columns_expr([*keys, *texts]))
        .mapInArrow(
            count_partition,
            "column int, text string, pairs array<int>, keys array<string>, counts array<int>",
        )
        .withColumn(
            "share", F.pmod(F.xxhash64("text"), F.lit(count // _RECORDS_PER_GROUP + 1))
        )
        .groupBy("column", "share")
        .applyInArrow(
            merge_group, "pair int, key string, text string, total long, commonest long"
        )
        .groupBy("pair", "key", "text")
        .agg(
            F.sum("total").alias("total"),
            F.coalesce(F.max("commonest"), F.sum("total")).alias("commonest"),
        )
    )
    stat_exprs = {
        "records": "sum(IF(is_key, total, 0))",
        "distinct_keys": "count_if(is_key)",
        "exceptions": "sum(IF(is_key, total - commonest, 0))",
        "baseline_exceptions": "sum(IF(is_key, total, 0)) - max(IF(is_key, 0, total))",
    }
    return (
        cells.selectExpr(
            "pair",
            "total",
            "commonest",
            "inline(array(struct(true, key), struct(false, text AS key)))",
        )
        .toDF("pair", "total", "commonest", "is_key", "value")
        .filter(F.isnotnull("value"))
        .groupBy("pair", "is_key", "value")
        .agg(F.sum("total").alias("total"), F.max("commonest").alias("commonest"))
        .groupBy("pair")
        .agg(*(F.expr(expr).alias(name) for name, expr in stat_exprs.items()))
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return each row's dictionary index (-1 for null) and the dictionary of distinct values."""
    encoded = column.combine_chunks().dictionary_encode()
    return encoded.indices.fill_null(-1).to_numpy().astype(np.int64), encoded.dictionary


def _count_cells_by_text(
    keys: Sequence[pa.ChunkedArray], texts: Sequence[pa.ChunkedArray]
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences with each pair's key values, with one row per ``column`` of ``texts`` and distinct ``text``."""
    key_indices, key_dictionaries = zip(*map(_dictionary_encode, keys))
    cardinalities = np.array(list(map(len, key_dictionaries)))
    all_keys = pa.concat_arrays(key_dictionaries)
    key_column_ids = np.repeat(np.arange(len(keys), dtype=np.int32), cardinalities)
    key_indices = np.stack(key_indices)
    has_key = key_indices >= 0
    key_ids = key_indices + (cardinalities.cumsum() - cardinalities)[:, None]
    for column, (text_ids, distinct_texts) in enumerate(map(_dictionary_encode, texts)):
        cell_ids = (text_ids * len(all_keys) + key_ids)[has_key & (text_ids >= 0)]
        if not len(cell_ids):
            continue
        cell_ids, counts = np.unique(cell_ids, return_counts=True)
        offsets = pa.array(
            cell_ids.searchsorted(np.arange(len(distinct_texts) + 1) * len(all_keys)),
            pa.int32(),
        )
        cell_key_ids = cell_ids % len(all_keys)
        list_cols = {
            "pairs": pa.array(key_column_ids[cell_key_ids] * len(texts) + column),
            "keys": all_keys.take(cell_key_ids),
            "counts": pa.array(counts, pa.int32()),
        }
        scalar_cols = {
            "column": np.full(len(distinct_texts), column, np.int32),
            "text": distinct_texts,
        }
        yield pa.record_batch(
            scalar_cols
            | {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in list_cols.items()
            }
        )


def _merge_cell_counts(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Yield the marginals of a group's cells. Above ``limit`` cells, flush partial counts for Spark to aggregate."""
    buffer, fits_in_memory = [], True
    for chunk in _chunk_batches(batches):
        pairs, keys, counts = (
            pc.list_flatten(chunk[name]) for name in ("pairs", "keys", "counts")
        )
        texts = chunk["text"].take(
            pc.list_parent_indices(chunk["pairs"].combine_chunks())
        )
        new_cells = pa.table(
            {
                "pair": pairs,
                "key": keys,
                "text": texts,
                "total": counts.cast(pa.int64()),
            }
        )
        buffer = [
            _aggregate_table(
                pa.concat_tables([*buffer, new_cells]),
                ["pair", "key", "text"],
                total=("total", "sum"),
            )
        ]
        if len(buffer[0]) > limit:
            fits_in_memory = False
            yield _to_partial_marginals(buffer.pop())
    yield from map(
        _compute_marginals if fits_in_memory else _to_partial_marginals, buffer
    )


def _compute_marginals(cells: pa.Table) -> pa.Table:
    """Return each key's total and largest cell count (null ``text``), and each pair's most frequent text (null ``key``)."""
    by_key = _aggregate_table(
        cells, ["pair", "key"], total=("total", "sum"), commonest=("total", "max")
    )
    by_text = _aggregate_table(cells, ["pair", "text"], total=("total", "sum")).sort_by(
        [("total", "descending")]
    )
    top_texts = _aggregate_table(
        by_text, ["pair"], text=("text", "first"), total=("total", "first")
    )
    return pa.concat_tables([by_key, top_texts], promote_options="default")


def _to_partial_marginals(cells: pa.Table) -> pa.Table:
    return cells.append_column("commonest", pa.nulls(len(cells), pa.int64()))


def _aggregate_table(
    table: pa.Table, keys: list[str], **aggregates: tuple[str, str]
) -> pa.Table:
    grouped = table.group_by(keys, use_threads=False).aggregate(
        list(aggregates.values())
    )
    return grouped.select([*keys, *map("_".join, aggregates.values())]).rename_columns(
        [*keys, *aggregates]
    )
