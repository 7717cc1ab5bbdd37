"""Read and write a tokenised corpus as compressed blocks of token ids, in ascending ``doc_id`` order.

Each Parquet row holds one :mod:`skyledger.llm.range_coder` block, along with the ids and lengths of the
complete documents in it. Parquet is only the container: it lets Spark commit the files atomically on
any file system, even when tasks are retried.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.batches import limit_arrow_batch_size, make_list_array, slices
from skyledger.llm.range_coder import decode_block, encode_block
from skyledger.llm.words import sizes_to_offsets, hash_values
from skyledger.sources.files import literal
from skyledger.workspace import checkpoint

BLOCK_IDS = 1 << 21

_BLOCK_SCHEMA = (
    "offset long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
)

# Blocks are already compressed, and so large that Parquet must check sizes after every row to keep row groups small.
_LARGE_VALUE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 32 << 20,
}

_REMEMBERED_WORDS = 1 << 22
_REMEMBERED_BYTES = 96 << 20
_TEXT_BATCH_BYTES = 4 << 20
_WORDS_PER_CALL = 100

# Inserted between batched words so that the resulting token ids can be split by word.
_SEPARATOR = "~"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenise the documents, append ``end_id`` to each and write them to the new directory ``path``.

    ``tokenizer_path`` is a JSON file for the ``tokenizers`` library. Special tokens are not added, and
    truncation and padding are disabled. If the tokenizer drops whitespace and never merges across it, set
    ``by_word``: the ids are the same, but each worker caches them per word to avoid tokenising it again.

    A null or empty text produces only the end id. Null ids sort first, and rows with duplicate ids are all written,
    ordered by a hash of their text. A block is flushed after the document that brings it to ``block_ids`` tokens,
    so documents never span blocks. An empty table produces a directory with no blocks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end_bytes = end_id.to_bytes(4, "little")
    # Each Python worker deserialises its own copy of a broadcast once, so anything stored here persists across tasks.
    worker_state = docs.sparkSession.sparkContext.broadcast({})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json, worker_state.value)
        tokenise = encoder.word_by_word if by_word else encoder.whole
        documents = (
            (doc_id, ids + end_bytes)
            for batch in batches
            for rows in slices(batch["text"], _TEXT_BATCH_BYTES)
            for doc_id, ids in zip(
                batch["doc_id"][rows].to_pylist(), tokenise(batch["text"][rows])
            )
        )
        return _iter_blocks(documents, block_ids)

    limit_arrow_batch_size(docs.sparkSession)
    # The last key acts as a salt, so heavily duplicated rows can be spread across several tasks.
    sort_keys = [F.col("doc_id"), F.xxhash64("text"), F.col("origin")]
    (
        docs.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
        )
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _BLOCK_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.options(**_LARGE_VALUE_WRITE_OPTIONS)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) for each document.

    ``start`` is the total token count of all preceding documents. Blocks are decoded in the task that reads them,
    and a corrupt block fails the job.
    """
    blocks_df = spark.read.schema(f"{_BLOCK_SCHEMA}, part int").parquet(literal(path))
    # This table has only one row per write task.
    partition_sizes_df = blocks_df.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    partition_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    partition_offsets = checkpoint(
        partition_sizes_df.select("part", partition_start.alias("part_start"))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns):
                offsets = sizes_to_offsets(lengths.values.to_numpy())
                ids = _to_binary_array(decode_block(block.as_py()), offsets)
                columns = [
                    doc_ids.values,
                    start.as_py() + offsets[:-1],
                    lengths.values,
                    ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

    limit_arrow_batch_size(spark)
    return (
        blocks_df.join(partition_offsets.as_lookup(), "part")
        .select(
            (F.col("part_start") + F.col("offset")).alias("start"),
            "doc_ids",
            "lengths",
            "block",
        )
        .mapInArrow(
            decode_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


class WordCache:
    """Caches words and their token ``ids`` in two Arrow arrays. Each hash slot points to its most recent word."""

    def __init__(self) -> None:
        self._words = self.ids = pa.array([b""], pa.binary())
        self._slots = np.zeros(2 * _REMEMBERED_WORDS, np.int32)

    def is_full(self) -> bool:
        """Return whether the cache has exceeded its word or byte limit and should be reset."""
        return (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES
        )

    def places(
        self, words: pa.BinaryArray, encode: Callable[[pa.BinaryArray], pa.BinaryArray]
    ) -> np.ndarray:
        """Return the indices into ``ids`` for the given distinct words, encoding and adding any cache misses."""
        slots = (hash_values(words) % len(self._slots)).view(np.int64)
        indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(indices), words).to_numpy(
                zero_copy_only=False
            )
        )
        indices[misses] = self._slots[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        new_words = words.take(misses)
        self._words, self.ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self.ids, encode(new_words)])
        return indices


class TextEncoder:
    """Encodes texts as little-endian 32-bit token ids. Its :class:`WordCache` is stored in ``worker_state``."""

    def __init__(self, tokenizer_json: str, worker_state: dict[str, WordCache]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._shelf = worker_state

    def whole(self, texts: pa.StringArray) -> list[bytes]:
        """Tokenise each text in full, without the word cache."""
        return [np.array(ids, "<u4").tobytes() for ids in self._ids(texts)]

    def word_by_word(self, texts: pa.StringArray) -> list[bytes]:
        """Tokenise only uncached words, then concatenate the per-word ids for each text."""
        if not self._shelf or self._shelf["words"].is_full():
            self._shelf["words"] = WordCache()
        cache = self._shelf["words"]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        cache_indices = cache.places(words.dictionary.cast(pa.binary()), self._words)
        encoded_words = make_list_array(
            word_lists.offsets.to_numpy(),
            cache.ids.take(cache_indices).take(words.indices),
        )
        return pc.binary_join(encoded_words, pa.scalar(b"", pa.binary())).to_pylist()

    def _words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words in separator-joined batches to amortise call overhead, or singly if the separator is ambiguous."""
        words, (separator_ids,) = words.cast(pa.string()), self._ids(
            pa.array([_SEPARATOR])
        )
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        batches = self._ids(
            pc.binary_join(make_list_array(offsets, words), f" {_SEPARATOR} ")
        )
        for i, (start, stop) in enumerate(zip(offsets, offsets[1:])):
            batch = np.array(batches[i] + separator_ids, np.int64)
            if (
                len(separator_ids) == 1
                and np.count_nonzero(batch == separator_ids[0]) == stop - start
            ):
                batches[i] = np.where(batch == separator_ids[0], -1, batch)
            else:
                batches[i] = [
                    token
                    for ids in self._ids(words[start:stop])
                    for token in (*ids, -1)
                ]
        ids = np.concatenate([np.empty(0, np.int64), *batches])
        word_ends = np.flatnonzero(ids < 0)
        return _to_binary_array(
            ids[ids >= 0].astype("<u4"),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _ids(self, texts: pa.StringArray) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split 32-bit ids at ``offsets`` into binary values without copying them."""
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _iter_blocks(
    documents: Iterable[tuple[int | None, bytes]], block_ids: int
) -> Iterator[pa.RecordBatch]:
    offset, size, buffer = 0, 0, []
    for document in documents:
        buffer.append(document)
        size += len(document[1]) // 4
        if size >= block_ids:
            yield _build_block(offset, buffer)
            offset, size, buffer = offset + size, 0, []
    if buffer:
        yield _build_block(offset, buffer)


def _build_block(
    offset: int, documents: list[tuple[int | None, bytes]]
) -> pa.RecordBatch:
    doc_ids, encoded_docs = zip(*documents)
    ids = np.frombuffer(b"".join(encoded_docs), "<u4")
    int64_list_type = pa.list_(pa.int64())
    return pa.record_batch(
        {
            "offset": [offset],
            "n_ids": [len(ids)],
            "doc_ids": pa.array([doc_ids], int64_list_type),
            "lengths": pa.array(
                [[len(document) // 4 for document in encoded_docs]], int64_list_type
            ),
            "block": [encode_block(ids)],
        }
    )
