"""SentencePiece text normalisation as a cascade of two byte-level transducers, vectorised with NumPy.

The first applies the model's character map: a longest-match trie whose final states emit a replacement.
The second handles whitespace, using two states (after a space or not) and a table of the bytes emitted in each.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.words import concat_ranges

SPACE_MARK = "▁".encode()

_SPACE = ord(" ")
_BYTES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class CharacterMap:
    """A double-array trie whose final states point into the ``replacements`` buffer.

    A byte transitions from ``state`` to ``bases[state] ^ byte`` if the target's ``labels`` entry equals the byte.
    A final state emits ``sizes[state]`` bytes from offset ``starts[state]``; other states have size -1.
    """

    bases: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    replacements: np.ndarray

    @classmethod
    def compile(cls, blob: bytes) -> "CharacterMap":
        """Parse a serialised character map: the trie size, its 32-bit units, then null-terminated replacements."""
        trie_size = int.from_bytes(blob[:4], "little")
        units = np.frombuffer(blob, "<u4", trie_size // 4, 4).astype(np.int64)
        replacements = np.frombuffer(blob, np.uint8, offset=4 + trie_size)
        bases = np.arange(len(units)) ^ units >> 10 << (units >> 6 & 8)
        is_value = units >> 31 == 1
        final_states = np.flatnonzero(~is_value & (units & 256 > 0))
        starts = np.zeros_like(units)
        sizes = np.full(len(units), -1)
        ends = np.flatnonzero(replacements == 0)
        starts[final_states] = units[bases[final_states]] & (2**31 - 1)
        sizes[final_states] = (
            ends[np.searchsorted(ends, starts[final_states])] - starts[final_states]
        )
        return cls(
            bases,
            np.where(is_value | (units & 255 == 0), -1, units & 255),
            starts,
            sizes,
            replacements,
        )

    def rewrite(self, data: np.ndarray) -> np.ndarray:
        """Replace each leftmost-longest match in ``data``, which must be valid UTF-8."""
        parts, offset = [data[:0]], 0
        while offset < len(data):
            remaining = data[offset:]
            starts, ends, states = self._matches(
                remaining, min(len(remaining), _BYTES_AT_ONCE)
            )
            consumed = int(ends.max(initial=min(len(remaining), _BYTES_AT_ONCE)))
            emitted = self.replacements[
                concat_ranges(self.starts[states], self.sizes[states])
            ]
            insert_idx = np.repeat(ends - np.cumsum(ends - starts), self.sizes[states])
            parts.append(
                np.insert(
                    np.delete(
                        remaining[:consumed], concat_ranges(starts, ends - starts)
                    ),
                    insert_idx,
                    emitted,
                )
            )
            offset += consumed
        return np.concatenate(parts)

    def _matches(
        self, data: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and final state of non-overlapping matches starting in the first ``count`` bytes.

        The trie is traversed from all start positions at once, one byte per iteration.
        """
        ends, final_states = np.zeros((2, count), np.int64)
        starts = np.arange(count)
        states = np.zeros(count, np.int64)
        depth = 0
        while len(starts):
            byte = data.take(starts + depth, mode="clip")
            states = self.bases[states] ^ byte
            depth = depth + 1
            has_transition = (self.labels[states] == byte) & (
                starts + depth <= len(data)
            )
            starts = starts[has_transition]
            states = states[has_transition]
            is_final = self.sizes[states] >= 0
            ends[starts[is_final]], final_states[starts[is_final]] = (
                starts[is_final] + depth,
                states[is_final],
            )

        selected = []
        last_end = 0
        starts = np.flatnonzero(ends)
        for start, end in zip(starts.tolist(), ends[starts].tolist()):
            if start >= last_end:
                selected.append(start)
                last_end = end
        return np.array(selected, np.int64), ends[selected], final_states[selected]


@dataclass(frozen=True)
class Normaliser:
    """Applies the optional ``characters`` map, then normalises whitespace.

    ``passes`` records whether each byte is kept after a non-space (row 0) or a space (row 1).
    """

    characters: CharacterMap | None
    passes: np.ndarray
    adds_space: bool

    @classmethod
    def compile(
        cls,
        character_map: bytes,
        add_dummy_prefix: bool,
        remove_extra_whitespaces: bool,
    ) -> "Normaliser":
        """Build the transducers from a model's normaliser settings."""
        passes = np.ones((2, 256), bool)
        passes[1, _SPACE] = not remove_extra_whitespaces
        return cls(
            CharacterMap.compile(character_map) if character_map else None,
            passes,
            add_dummy_prefix,
        )

    def __call__(self, text: bytes) -> bytes:
        """Normalise a text, replacing :data:`SPACE_MARK` with a plain space as the lexicon expects."""
        data = np.frombuffer(text.decode(errors="replace").encode(), np.uint8)
        if self.characters:
            data = self.characters.rewrite(data)
        if self.passes[1, _SPACE]:
            return b" " * (self.adds_space and bool(text)) + data.tobytes().replace(
                SPACE_MARK, b" "
            )
        # The initial state is "after a space", and each later state depends only on the previous byte.
        states = np.concatenate([[True], data == _SPACE])[:-1].view(np.uint8)
        collapsed = data[self.passes[states, data]].tobytes().replace(SPACE_MARK, b" ")
        return (b" " * self.adds_space + collapsed).rstrip(b" ")
