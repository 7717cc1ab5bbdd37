"""Array representation of n-grams: word encoding, shard assignment and serialisation for the shuffle.

N-grams are stored as a matrix with one column per n-gram. The rows hold the context words, nearest first, followed
by the predicted word. Sorting by those rows makes the contexts of every length contiguous.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from skyledger.llm.batches import cut_between_words, slices
from skyledger.llm.words import Words, sizes_to_offsets, mix64

# Word keys are hashes with this bit set. Smaller codes are the ranks of frequent words.
RARE_FLAG = 1 << 62

# Key of the end-of-text token, which also pads the context at the start of a text.
END_OF_TEXT = RARE_FLAG


def iter_token_keys(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield word keys in chunks, with ASCII letters lowercased and :data:`END_OF_TEXT` after each text."""
    for *short_texts, last_text in (
        chunk[rows].to_pylist() for chunk in texts.chunks for rows in slices(chunk)
    ):
        # Only the last text of a slice can be long.
        first_piece, *remaining_pieces = cut_between_words(last_text)
        yield _hash_tokens([*short_texts, first_piece])
        yield from (_hash_tokens([piece]) for piece in remaining_pieces)
        yield np.array([END_OF_TEXT])


def _hash_tokens(texts: Sequence[bytes]) -> np.ndarray:
    words = Words.of([text.lower() for text in texts])
    return np.insert(
        (words.hashes() >> 2).view(np.int64) | RARE_FLAG,
        words.bounds[1:-1],
        END_OF_TEXT,
    )


@dataclass(frozen=True)
class Lexicon:
    """The ``keys`` and ``counts`` of the most frequent tokens, plus the ``total`` and ``distinct`` token counts.

    The frequent tokens are only used to shorten codes and balance shards. Any other word uses its key as its code
    and is modelled in the same way.
    """

    keys: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    shard_tokens: int

    @property
    def shards(self) -> int:
        """The number of shards."""
        return self.total // self.shard_tokens + 1

    def by_shard(
        self, key_chunks: Iterable[np.ndarray], order: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Build n-grams from :func:`iter_token_keys` output and yield ``(shard, n-grams, text indices)`` per shard."""
        code_chunks = [self._codes(np.full(order, END_OF_TEXT))]
        shard_ids = []
        for chunk in filter(len, key_chunks):
            code_chunks.append(self._codes(chunk))
            shard_ids.append(
                self._shard_of(
                    np.append(code_chunks[-2][-1], code_chunks[-1][:-1]),
                    code_chunks[-1],
                )
            )
        codes = np.concatenate(code_chunks)
        del code_chunks
        end_code = codes[0]
        lengths = np.diff(
            np.flatnonzero(codes[order - 1 :] == end_code), append=len(codes) - order
        )
        text_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        for shard, positions in group_indices(np.concatenate(shard_ids)):
            grams = np.stack(
                [codes[order - lag :][positions] for lag in (*range(1, order), 0)]
            )
            for nearer, farther in zip(grams, grams[1:-1]):
                farther[nearer == end_code] = end_code
            yield shard, grams, text_ids[positions].astype(np.int64)

    def is_spread(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose following n-grams can span multiple shards."""
        range_idx = np.minimum(codes, len(self.keys))
        first = self._starts[range_idx]
        last = self._starts[range_idx + 1] - 1
        return (codes < RARE_FLAG) & (
            first // self.shard_tokens != last // self.shard_tokens
        )

    def count_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the count of each frequent word, or 0 for rare words."""
        return np.where(
            codes < RARE_FLAG, self._counts[np.minimum(codes, len(self.keys))], 0
        )

    @cached_property
    def _counts(self) -> np.ndarray:
        return np.append(self.counts, self.total + 1 - self.counts.sum())

    @cached_property
    def _starts(self) -> np.ndarray:
        return sizes_to_offsets(self._counts)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.keys)

    def _shard_of(self, prev_codes: np.ndarray, last_codes: np.ndarray) -> np.ndarray:
        """Assign n-grams to shards by range-partitioning the training tokens, grouped by word.

        The second-to-last word selects a range, and a hash of the last word selects an offset within it. Rare words
        share one range and hash the second-to-last word instead. This co-locates an n-gram with its back-off n-grams
        and avoids skew: a word that makes up a third of the corpus gets a third of the shards.
        """
        range_idx = np.minimum(prev_codes, len(self.keys))
        hashes = (
            mix64(
                np.where(prev_codes < RARE_FLAG, last_codes, prev_codes).view(np.uint64)
            )
            >> 1
        ).view(np.int64)
        shard = (
            self._starts[range_idx] + hashes % self._counts[range_idx]
        ) // self.shard_tokens
        return shard.astype(np.min_scalar_type(self.shards))

    def _codes(self, keys: np.ndarray) -> np.ndarray:
        ranks = self._ranks.get_indexer(keys)
        return np.where(ranks < 0, keys, ranks)


def group_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group an array of small integers by value, returning each distinct value with its ascending indices."""
    sort_idx = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(group_ids[None, sort_idx]))
    return zip(group_ids[sort_idx[starts]].tolist(), np.split(sort_idx, starts[1:]))


def is_run_start(rows: np.ndarray) -> np.ndarray:
    """Return a mask marking the first column and every column that differs from the previous one."""
    return np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])[
        : rows.shape[1]
    ]


def to_dense_ids(codes: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Map codes to small order-preserving ids. Return the ids, the first rare-word id and the rare-word keys."""
    ids = codes.flatten()
    rare_idx = np.flatnonzero(ids >= RARE_FLAG)
    rare_keys, ranks = np.unique(ids[rare_idx], return_inverse=True)
    ids[rare_idx] = 0
    first_rare = int(ids.max(initial=0)) + 1
    ids[rare_idx] = first_rare + ranks
    return ids.reshape(codes.shape), first_rare, rare_keys


def argsort_ngrams(grams: np.ndarray) -> np.ndarray:
    """Return the indices that sort the n-grams lexicographically.

    ``np.sort`` is much faster than ``np.argsort``, so each pass packs as many rows as fit into one integer key, with
    the n-gram's position in the low bits. Rows are processed last to first, as in an LSD radix sort.
    """
    sort_idx = positions = np.arange(grams.shape[1])
    position_bits = len(positions).bit_length()
    key, used_bits = positions.copy(), position_bits
    for row in grams[::-1]:
        ids = (
            to_dense_ids(row)[0]
            if row.max(initial=0) >= RARE_FLAG
            else row.astype(np.int64)
        )
        ids -= ids.min(initial=RARE_FLAG)
        row_bits = int(ids.max(initial=0)).bit_length()
        if used_bits + row_bits > 63:
            sort_idx = sort_idx[np.sort(key) & ((1 << position_bits) - 1)]
            key, used_bits = positions.copy(), position_bits
        key |= (ids if sort_idx is positions else ids[sort_idx]) << used_bits
        used_bits += row_bits
    return sort_idx[np.sort(key) & ((1 << position_bits) - 1)]


def sum_ngram_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams and the total count of each."""
    sort_idx = argsort_ngrams(grams)
    grams = grams.take(sort_idx, axis=1)
    starts = np.flatnonzero(is_run_start(grams))
    return grams.take(starts, axis=1), np.add.reduceat(counts[sort_idx], starts)


def pack_ngrams(grams: np.ndarray, values: np.ndarray) -> bytes:
    """Serialise sorted n-grams with one integer value each, using about five bytes per n-gram.

    Ids are delta-encoded within runs, and each byte plane is compressed as a separate block.
    """
    ids, first_rare, rare_keys = to_dense_ids(grams)
    rows, in_run = [], np.arange(len(values)) > 0
    for row in ids:
        deltas = np.diff(row, prepend=0)
        rows.append(np.where(in_run, deltas, row))
        in_run &= deltas == 0
    rows.append(values)
    widths = [(int(row.max(initial=0)).bit_length() + 7) // 8 for row in rows]
    planes = (
        row.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
        for row, width in zip(rows, widths)
    )
    header = np.concatenate(
        [[len(widths), len(values), first_rare, len(rare_keys)], widths, rare_keys]
    ).astype("<i8")
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = (
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for section in ([header], *planes)
        for plane in section
    )
    return b"".join(blocks) + compressor.flush()


def unpack_ngrams(payload: bytes | pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the n-grams and values written by :func:`pack_ngrams`."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    num_rows, num_grams, first_rare, num_rare = np.frombuffer(data, "<i8", 4).tolist()
    widths, rare_keys = np.split(
        np.frombuffer(data, "<i8", num_rows + num_rare, 32), [num_rows]
    )
    planes = np.frombuffer(
        data, np.uint8, offset=8 * (4 + num_rows + num_rare)
    ).reshape(widths.sum(), num_grams)
    buffer = np.zeros((num_rows, num_grams, 8), np.uint8)
    for row, row_planes in zip(buffer, np.split(planes, np.cumsum(widths))):
        row[:, : len(row_planes)] = row_planes.T
    rows = buffer.view("<i8")[:, :, 0]
    in_run = np.arange(num_grams) > 0
    grams = rows[:-1]
    for deltas in grams:
        prefix_sums = np.cumsum(deltas)
        prefix_sums -= np.maximum.accumulate(np.where(in_run, 0, prefix_sums - deltas))
        in_run &= deltas == 0
        deltas[:] = prefix_sums
    is_rare = grams >= first_rare
    grams[is_rare] = rare_keys[grams[is_rare] - first_rare]
    return grams, rows[-1]
