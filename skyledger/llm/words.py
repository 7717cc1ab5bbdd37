"""Vectorised tokenisation and hashing of text batches with NumPy. Words are delimited by ASCII whitespace."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The odd number nearest to 2**64 divided by the golden ratio, and the SplitMix64 multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the count of each."""
    keys = np.sort(keys)
    run_starts = np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    )
    return keys[run_starts], np.diff(run_starts, append=len(keys))


@dataclass(frozen=True)
class Words:
    """A tokenised batch: the texts concatenated in ``data``, with word byte offsets in ``starts`` and ``ends``.

    Text ``i`` begins at ``offsets[i]`` and is followed by a line feed. Its words have the indices from
    ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        """Tokenise the texts on ASCII whitespace."""
        data = np.frombuffer(b"\n".join([b"", *texts, b" " * 8]), np.uint8)
        offsets = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
        is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_spans(self.data, self.starts, self.ends - self.starts)


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an overlapping view of ``data`` with one ``dtype`` value starting at each byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def hash_values(values: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each value in an Arrow array, which must not contain nulls."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return _hash_spans(
        np.frombuffer(data_buffer.to_pybytes() + bytes(8), np.uint8),
        offsets[:-1],
        np.diff(offsets),
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte blocks. ``data`` must have eight bytes of padding after the last span."""
    blocks = sliding_byte_windows(data, "<u8")
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        tail_counts = (sizes[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        block_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            blocks[starts[span_ids] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - block_offsets, 8)]
        )
        tail_blocks = mix64(
            mix64(tail_blocks) + block_offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_spans] += np.add.reduceat(
            tail_blocks, sizes_to_offsets(tail_counts)[:-1]
        )
    return mix64(hashes + sizes.view(np.uint64))


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``width``-word shingle in each run of words. Return the hashes and their per-run offsets.

    A run shorter than ``width`` yields a single shingle of all its words, and an empty run yields none.
    """
    sizes = np.diff(offsets)
    padded_starts = offsets[:-1] + width * np.arange(len(sizes))
    padded = np.zeros(len(hashes) + width * (len(sizes) + 1), np.uint64)
    padded[concat_ranges(padded_starts, sizes)] = hashes
    window_hashes = padded[:-width].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[shift : shift - width]
    shingle_counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    return mix64(
        window_hashes[concat_ranges(padded_starts, shingle_counts)]
    ), sizes_to_offsets(shingle_counts)
