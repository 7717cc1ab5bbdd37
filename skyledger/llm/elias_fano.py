"""Compressed integer sequences with vectorized random access.

Each sequence is a single array of 64-bit words, so it can be read from a memory-mapped file without decompression.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from skyledger.llm.words import sizes_to_offsets, sliding_byte_windows

# Maximum number of bits that one byte-aligned 8-byte read is guaranteed to cover from any bit position.
_WINDOW_BITS = 57

# Lookup table of the set bit positions in each byte value, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()


def pack_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate word arrays, prefixed by a header with their count and lengths."""
    return np.concatenate(
        [np.array([len(arrays), *map(len, arrays)], np.uint64), *arrays]
    )


def unpack_arrays(words: np.ndarray) -> list[np.ndarray]:
    """Return views of the arrays packed by :func:`pack_arrays`."""
    count = int(words[0])
    offsets = 1 + count + sizes_to_offsets(words[1 : 1 + count].view(np.int64))
    return [words[start:stop] for start, stop in zip(offsets, offsets[1:])]


class BitPackedArray:
    """Frame-of-reference encoded integers: deltas from the minimum, packed at the bit width of the largest delta."""

    def __init__(self, words: np.ndarray):
        self._least, self._width = words[:2].view(np.int64).tolist()
        self._bits = words[2:]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode the values as an array of 64-bit words."""
        min_value, max_value = (
            (int(values.min()), int(values.max())) if len(values) else (0, 0)
        )
        width = (max_value - min_value).bit_length()
        deltas = (values - min_value).astype(np.uint64)
        words = np.zeros(len(values) * width // 64 + 4, np.uint64)
        words[:2].view(np.int64)[:] = min_value, width
        word_idx, shift = _split_bit_positions(np.arange(len(values)) * width)
        np.add.at(words[2:], word_idx, deltas << shift)
        np.add.at(words[3:], word_idx, deltas >> 1 >> (63 - shift))
        return words

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        deltas = _read_bits(self._bits, indices * self._width, self._width)
        return deltas + self._least if self._least else deltas


class EliasFano:
    """Sorted non-negative integers, encoded in about ``2 + log2(mean gap)`` bits each.

    The low bits of each value are bit-packed. The high bits are unary coded: a zero starts each bucket of values
    with the same high bits, followed by a one for each value in it (Vigna, "Quasi-Succinct Indices", 2013).
    """

    def __init__(self, words: np.ndarray):
        header, low_bits, self._high = unpack_arrays(words)
        self._count, self._width, self._buckets = header.tolist()
        self._low = BitPackedArray(low_bits)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode the values as an array of 64-bit words."""
        max_value = int(values[-1]) if len(values) else 0
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        num_buckets = (max_value >> width) + 1
        high_bits = np.zeros(((len(values) + num_buckets + 2) // 64 + 2) * 64, bool)
        high_bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        header = np.array([len(values), width, num_buckets], np.uint64)
        low_bits = BitPackedArray.encode(values & ((1 << width) - 1))
        return pack_arrays(
            [header, low_bits, np.packbits(high_bits, bitorder="little").view("<u8")]
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._value(indices, self._select(indices, ones=True))

    def with_next(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``indices`` and at ``indices + 1``."""
        positions, next_positions = self._select_two(indices, ones=True)
        return self._value(indices, positions), self._value(indices + 1, next_positions)

    def successor(
        self, targets: np.ndarray, index_ranges: Sequence[np.ndarray] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value at or above each target, and whether it is an exact match.

        ``index_ranges`` is an optional (starts, stops) pair that restricts each search to a range of indices.
        """
        bucket = np.minimum(targets >> self._width, self._buckets)
        low_bits = targets & ((1 << self._width) - 1)
        start_bit, end_bit = self._select_two(bucket, ones=False)
        start = start_bit - bucket
        end = end_bit - bucket - 1
        if index_ranges:
            start = np.clip(start, *index_ranges)
            end = np.clip(end, *index_ranges)
        # Sort larger buckets first, so the binary searches that need another step are always at the front.
        num_steps = np.frexp(np.maximum(end - start - 1, 0))[1].astype(np.int8)
        order = np.argsort(-num_steps, kind="stable")
        left = start[order] - 1
        size = (end - start)[order]
        search_keys = low_bits[order]
        for num_active in len(order) - np.cumsum(np.bincount(num_steps))[:-1]:
            half = size[:num_active] >> 1
            size[:num_active] -= half
            left[:num_active] += (
                half
                & (self._low[left[:num_active] + half] - search_keys[:num_active]) >> 63
            )
        start[order] = left + 1
        nonempty = start < end
        candidate_bits = self._low[start]
        return start + (nonempty & (candidate_bits < low_bits)), nonempty & (
            candidate_bits == low_bits
        )

    def _value(self, indices: np.ndarray, high_positions: np.ndarray) -> np.ndarray:
        return (high_positions - indices - 1) << self._width | self._low[indices]

    def _select_two(
        self, ranks: np.ndarray, ones: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`_select` for each rank and the next, which is usually only a few bits further on."""
        positions = self._select(ranks, ones)
        lookahead = _read_bits(self._high, positions + 1, _WINDOW_BITS)
        gaps = np.bitwise_count(
            (~lookahead & lookahead - 1 if ones else lookahead & ~lookahead - 1).view(
                np.uint64
            )
        )
        next_positions = positions + 1 + gaps
        beyond_window = np.flatnonzero(gaps >= _WINDOW_BITS)
        next_positions[beyond_window] = self._select(ranks[beyond_window] + 1, ones)
        return positions, next_positions

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._high))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._high) + 1) - self._ones_before

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in the high bits of the one with each rank, or of the zero if ``ones`` is false."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self._high[word_idx] if ones else ~self._high[word_idx]
        rank = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        bit_offset = np.zeros_like(rank)
        for half_width, half_dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            lower_count = np.bitwise_count(bits.astype(half_dtype))
            in_upper_half = (rank >= lower_count).view(np.uint8)
            rank -= lower_count * in_upper_half
            bit_offset += half_width * in_upper_half
            bits = (bits >> half_width * in_upper_half).astype(half_dtype)
        return (
            64 * word_idx
            + bit_offset
            + _SET_BIT_POSITIONS[8 * bits.astype(np.intp) + rank]
        )


def _split_bit_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return positions >> 6, (positions & 63).view(np.uint64)


def _read_bits(words: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Read ``width`` bits starting at each bit position. ``words`` must end with a padding word."""
    if not width:
        return np.zeros_like(positions)
    if width <= _WINDOW_BITS:
        return sliding_byte_windows(words.view(np.uint8), "<i8")[positions >> 3] >> (
            positions & 7
        ) & ((1 << width) - 1)
    word_idx, shift = _split_bit_positions(positions)
    return (
        (words[word_idx] >> shift | words[word_idx + 1] << 1 << (63 - shift))
        & ((1 << width) - 1)
    ).view(np.int64)
