"""Self-contained, checksummed blocks of token ids, compressed with adaptive context mixing.

Three models predict each id: from id frequencies (order 0), from the previous id (order 1), and from the
previous two ids (order 2). Their mixture drives a range coder. The models are reset for every block, so blocks
can be decoded independently, and all arithmetic is exact.

A block is split into lanes that advance in lockstep. Each lane has its own coder and all lanes share the same
models, so every step is vectorised. The block layout is little-endian throughout:

    CRC-32 of the remaining bytes | header | zlib-compressed table | 32-bit digits of each lane

The table holds the block's delta-encoded distinct ids, followed by the number of digits in each lane.
"""

import math
import struct
import zlib

import numpy as np
import pandas as pd

from skyledger.llm.words import sizes_to_offsets

MAGIC = b"TKC1"

# This limit ensures that every interval fits in a signed 32-bit integer.
MAX_DISTINCT_IDS = (1 << 20) - 1

# Header fields: magic, id count, distinct id count, lane count, table size in bytes, CRC-32 of the uncompressed ids.
_HEADER_FORMAT = "<4s5I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_LANE_IDS, _MAX_LANES = 256, 8192
_WEIGHT_BITS, _CONTEXT_BITS = 8, 18
_CONTEXT_MULTIPLIER = 40_503
_REFRESH_STEPS = 32
_RADIX = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class ContextPredictor:
    """Stores a predicted next symbol and a confidence from 0 to 3 for each context, packed into one integer."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def look_up(self, context: np.ndarray) -> None:
        """Set each lane's ``symbol`` and ``confidence`` from its context."""
        self._context, self._entry = context, self._table.take(context)
        self.symbol, self.confidence = self._entry >> 2, self._entry & 3

    def learn(self, symbol: np.ndarray, hit: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss. Replace the prediction if it would go negative."""
        confidence = np.minimum(self.confidence + (hit << 1) - 1, 3)
        replace_mask = confidence >> 31
        updated_entry = self._entry - self.confidence + confidence
        self._table[self._context] = (updated_entry & ~replace_mask) | (
            symbol << 2 & replace_mask
        )


class MixtureModel:
    """Adaptive distribution over each lane's next symbol, represented as subintervals of ``[0, 2**bits)``.

    Orders 1 and 2 each predict a single symbol. The mixture weights of all three orders are based on past hit
    rates at the same confidence levels. For speed, symbols and intervals are 32-bit arrays, and comparisons
    use the bitmask ``(a - b) >> 31``, which has all bits set where ``a < b``.
    """

    def __init__(self, num_symbols: int, num_lanes: int):
        self._count_bits = max(16, num_symbols.bit_length() + 2)
        self.bits = self._count_bits + _WEIGHT_BITS
        self._counts = np.zeros(num_symbols, np.int64)
        self._outcomes = np.tile([8, 1, 1, 1], 32)
        self._first = ContextPredictor(num_symbols)
        self._second = ContextPredictor(1 << _CONTEXT_BITS)
        self._last = np.zeros(num_lanes, np.int32)
        self._unseen: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict(self._last, self._last)

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's point.

        A prediction's probability mass sits at the start of its symbol's interval. Subtracting the portion of
        both masses that lies below the point maps the point onto the order-0 scale.
        """
        if self._by_slot is None:
            self._by_slot = np.repeat(
                np.arange(len(self._widths), dtype=np.int32), self._widths
            )
        pred1 = self._first.symbol
        pred2 = self._second.symbol
        pred1_lower_mask = (pred1 - pred2) >> 31
        start1 = self._weight0 * self._starts.take(pred1) + (
            self._mass2 & ~pred1_lower_mask
        )
        start2 = self._weight0 * self._starts.take(pred2) + (
            self._mass1 & pred1_lower_mask
        )
        mass_below = np.minimum(np.maximum(point - start1, 0), self._mass1)
        mass_below += np.minimum(np.maximum(point - start2, 0), self._mass2)
        return self._by_slot.take(
            ((point - mass_below) / self._weight0).astype(np.intp), mode="clip"
        )

    def advance(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width of each lane's symbol, then update all orders and predict the next."""
        pred1 = self._first.symbol
        pred2 = self._second.symbol
        index = symbol.astype(np.intp)
        hit1 = (pred1 == symbol).astype(np.int32)
        hit2 = (pred2 == symbol).astype(np.int32)
        start = self._weight0 * self._starts.take(index)
        start += (self._mass1 & ((pred1 - symbol) >> 31)) + (
            self._mass2 & ((pred2 - symbol) >> 31)
        )
        width = (
            self._weight0 * self._widths.take(index)
            + self._mass1 * hit1
            + self._mass2 * hit2
        )

        self._first.learn(symbol, hit1)
        self._second.learn(symbol, hit2)
        self._unseen.append((index, self._state << 2 | hit2 << 1 | hit1))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            symbols, outcomes = map(np.concatenate, zip(*self._unseen))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(outcomes, minlength=len(self._outcomes))
            self._unseen = []
            self._refresh()
        self._predict(
            index,
            (self._last * _CONTEXT_MULTIPLIER + symbol) & ((1 << _CONTEXT_BITS) - 1),
        )
        self._last = symbol
        return start.astype(np.uint64), width.astype(np.uint64)

    def _refresh(self) -> None:
        counts = 4 * self._counts + 1
        total = 1 << self._count_bits
        self._widths = (1 + counts * (total - len(counts)) // counts.sum()).astype(
            np.int32
        )
        self._widths[counts.argmax()] += total - self._widths.sum()
        self._starts, self._by_slot = (
            sizes_to_offsets(self._widths).astype(np.int32),
            None,
        )

        misses, hits1_only, hits2_only, hits_both = self._outcomes.reshape(-1, 4).T
        max_weight = (1 << _WEIGHT_BITS) - 1
        num_outcomes = misses + hits1_only + hits2_only + hits_both
        weights1 = hits1_only * max_weight // num_outcomes
        weights2 = (hits2_only + hits_both) * max_weight // num_outcomes
        self._weights = (weights1 << _WEIGHT_BITS | weights2).astype(np.int32)

    def _predict(self, context1: np.ndarray, context2: np.ndarray) -> None:
        order1, order2 = self._first, self._second
        order1.look_up(context1)
        order2.look_up(context2.astype(np.intp))
        self._state = (
            order1.confidence << 3
            | order2.confidence << 1
            | (order1.symbol == order2.symbol)
        )
        packed_weights = self._weights.take(self._state)
        weight1 = packed_weights >> _WEIGHT_BITS
        weight2 = packed_weights & ((1 << _WEIGHT_BITS) - 1)
        self._weight0 = (1 << _WEIGHT_BITS) - weight1 - weight2
        self._mass1, self._mass2 = (
            weight1 << self._count_bits,
            weight2 << self._count_bits,
        )


def encode_block(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids into a block. Supports at most ``MAX_DISTINCT_IDS`` distinct values."""
    ids = np.ascontiguousarray(ids, "<u4")
    symbols, alphabet = pd.factorize(ids, sort=True)
    if len(alphabet) > MAX_DISTINCT_IDS:
        raise ValueError(
            f"A block may hold {MAX_DISTINCT_IDS} distinct ids, not {len(alphabet)}."
        )
    num_lanes = min(math.ceil(len(ids) / _LANE_IDS), _MAX_LANES)
    lane_lengths, digits = (
        _encode_lanes(symbols, len(alphabet), num_lanes) if num_lanes else (ids, ids)
    )
    table = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), lane_lengths])
        .astype("<u4")
        .tobytes()
    )
    header = struct.pack(
        _HEADER_FORMAT,
        MAGIC,
        len(ids),
        len(alphabet),
        num_lanes,
        len(table),
        zlib.crc32(ids),
    )
    body = header + table + digits.astype("<u4").tobytes()
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into ids. Raises :class:`CorruptBlockError` if the block or the ids fail their checksum."""
    body = block[4:]
    if not body.startswith(MAGIC) or zlib.crc32(body) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("The block does not match its checksum.")
    _, num_ids, num_symbols, num_lanes, table_bytes, checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    table = np.frombuffer(
        zlib.decompress(body[_HEADER_BYTES : _HEADER_BYTES + table_bytes]), "<u4"
    )
    digits = np.frombuffer(body[_HEADER_BYTES + table_bytes :], "<u4").astype(np.uint64)
    ids = np.cumsum(table[:num_symbols]).astype("<u4")
    if num_lanes:
        ids = ids[
            _decode_lanes(
                digits, table[num_symbols:], num_symbols, math.ceil(num_ids / num_lanes)
            )[:num_ids]
        ]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids


def _encode_lanes(
    symbols: np.ndarray, num_symbols: int, num_lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    num_steps = math.ceil(len(symbols) / num_lanes)
    symbols_by_step = (
        np.pad(symbols.astype(np.int32), (0, num_lanes * num_steps - len(symbols)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = MixtureModel(num_symbols, num_lanes)
    low, span = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, _RADIX**2 - 1, np.uint64
    )
    digits = np.zeros(num_lanes * (num_steps + 2), np.uint64)
    lane_starts = np.arange(num_lanes) * (num_steps + 2)
    cursor = lane_starts.copy()

    def shift_out(lanes: np.ndarray) -> None:
        position, value = cursor[lanes], low[lanes]
        digits[position], cursor[lanes], low[lanes] = (
            value >> 32,
            position + 1,
            value << 32,
        )
        span[lanes] <<= 32

    for symbol in symbols_by_step:
        start, width = model.advance(symbol)
        unit = span >> model.bits
        offset = unit * start
        low += offset
        digits[cursor[np.flatnonzero(low < offset)] - 1] += 1
        span = unit * width
        shift_out(np.flatnonzero(span < _RADIX))
    for _ in range(2):
        shift_out(np.arange(num_lanes))

    # Propagate carries from digits that overflowed 32 bits to the preceding digit. A lane's first digit never overflows.
    digits = digits[
        (np.arange(num_steps + 2) < (cursor - lane_starts)[:, None]).ravel()
    ]
    while len(overflow_idx := np.flatnonzero(digits >= _RADIX)):
        digits[overflow_idx] -= _RADIX
        digits[overflow_idx - 1] += 1
    return cursor - lane_starts, digits


def _decode_lanes(
    digits: np.ndarray, lane_lengths: np.ndarray, num_symbols: int, num_steps: int
) -> np.ndarray:
    model = MixtureModel(num_symbols, len(lane_lengths))
    cursor = sizes_to_offsets(lane_lengths)[:-1] + 2
    code = digits[cursor - 2] << 32 | digits[cursor - 1]
    span = np.full(len(lane_lengths), _RADIX**2 - 1, np.uint64)
    symbols_by_step = np.empty((num_steps, len(lane_lengths)), np.int32)
    for step in range(num_steps):
        unit = span >> model.bits
        symbols_by_step[step] = symbol = model.symbol_at(
            (code // unit).astype(np.int32)
        )
        start, width = model.advance(symbol)
        code -= unit * start
        span = unit * width
        lanes = np.flatnonzero(span < _RADIX)
        position = cursor[lanes]
        code[lanes], cursor[lanes] = code[lanes] << 32 | digits[position], position + 1
        span[lanes] <<= 32
    return symbols_by_step.T.ravel()
