"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file is compiled into a cascade. The *normaliser* rewrites characters and whitespace. The *lexicon* is a
byte trie whose final arcs emit pieces, with fallback arcs that emit single bytes. The *grammar* assigns weights
to pieces. Each text is lazily composed with the cascade, and its encoding is the shortest path in the tropical
semiring, i.e. the path with the minimum sum of weights.

In a unigram model, a piece's weight is its negated score. BPE scores are merge priorities, so summing them is
meaningless. However, a piece sequence is a valid BPE output if and only if every adjacent pair is the BPE
encoding of its own concatenated text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The BPE grammar therefore tracks the previous piece, giving an arc zero weight if the pair is valid and infinite
weight otherwise. Exactly one path has finite weight, and its ids match those of the SentencePiece library.
"""

import math
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from skyledger.llm.batches import (
    BATCH_BYTES,
    BoundedCache,
    as_bytes,
    limit_arrow_batch_size,
    make_list_array,
    apply_text_udf,
    make_struct_array,
    with_struct_fields,
)
from skyledger.llm.normaliser import Normaliser
from skyledger.llm.words import sizes_to_offsets

_START, _EMITS = -1, 256

# Segment and text delimiters. Neither byte occurs in valid UTF-8.
_CUT, _TEXT_END = b"\xff", b"\xfe"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: the decoded bytes of each id, the ``scores`` of normal pieces, and the ``normaliser``."""

    surfaces: list[bytes]
    scores: dict[int, float]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    normaliser: Normaliser

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a BPE or unigram ``.model`` file with byte fallback. Raises ``ValueError`` for unsupported models."""
        model = model_format.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normaliser = model.normalizer_spec
        piece_types = model.SentencePiece
        normal_pieces = {
            piece.piece for piece in model.pieces if piece.type == piece_types.NORMAL
        }
        unsupported = {
            "a type other than BPE or unigram": trainer.model_type
            not in (trainer.BPE, trainer.UNIGRAM),
            "no byte fallback": not trainer.byte_fallback,
            "a character map for decoding": model.denormalizer_spec.precompiled_charsmap,
            "unescaped or trailing spaces": trainer.treat_whitespace_as_suffix
            or not normaliser.escape_whitespaces,
            "user-defined or unused pieces": any(
                p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for p in model.pieces
            ),
            "characters that are no piece themselves": not {
                "▁",
                *"".join(normal_pieces),
            }
            <= normal_pieces,
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"{path} has {' and '.join(reasons)}.")

        surfaces = [b""] * len(model.pieces)
        scores = {}
        byte_ids = [0] * 256
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece_types.NORMAL:
                surfaces[piece_id], scores[piece_id] = (
                    piece.piece.replace("▁", " ").encode(),
                    piece.score,
                )
            elif piece.type == piece_types.BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
                byte_ids[surfaces[piece_id][0]] = piece_id
        surfaces[trainer.unk_id] = trainer.unk_surface.encode()
        rules = (
            normaliser.precompiled_charsmap,
            normaliser.add_dummy_prefix,
            normaliser.remove_extra_whitespaces,
        )
        is_bpe = trainer.model_type == trainer.BPE
        return cls(
            surfaces,
            scores,
            byte_ids,
            trainer.unk_id,
            is_bpe,
            Normaliser.compile(*rules),
        )


class MergeGrammar:
    """Determines which pieces can be adjacent in BPE output. Arcs are computed lazily."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._priority = {
            model.surfaces[piece_id]: score for piece_id, score in model.scores.items()
        }
        self._histories: dict[int, list[tuple[float, bytes, bytes]]] = {}

    def allows(self, pair: tuple[int, int]) -> bool:
        """Return whether BPE produces the second piece without merging across its boundary with the first."""
        left, right = map(self._history, pair)
        if not left or not right:
            return bool(right)
        left_idx = right_idx = 0
        while True:
            (left_priority, _, last), (right_priority, first, _) = (
                left[left_idx],
                right[right_idx],
            )
            cross_priority = self._priority.get(last + first)
            # Ties in priority go to the leftmost merge.
            if (
                cross_priority is not None
                and cross_priority > left_priority
                and cross_priority >= right_priority
            ):
                return False
            if left_priority < right_priority:
                right_idx += 1
            elif left_priority > -math.inf:
                left_idx += 1
            else:
                return True

    def _history(self, piece_id: int) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge priority, first symbol, last symbol) per merge state. Empty if the piece is unreachable."""
        if piece_id not in self._histories:
            text = (
                self._model.surfaces[piece_id].decode()
                if piece_id in self._model.scores
                else ""
            )
            symbols = [character.encode() for character in text]
            states = []
            while len(symbols) > 1:
                priorities = [
                    self._priority.get(a + b, -math.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                if (best := max(priorities)) == -math.inf:
                    break
                states.append((best, symbols[0], symbols[-1]))
                idx = priorities.index(best)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            self._histories[piece_id] = (
                [*states, (-math.inf, symbols[0], symbols[0])]
                if len(symbols) == 1
                else []
            )
        return self._histories[piece_id]


class Transducer:
    """A compiled model that encodes batches of texts as piece ids."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._lexicon: dict = {}
        for piece_id in model.scores:
            state = self._lexicon
            for byte in model.surfaces[piece_id]:
                state = state.setdefault(byte, {})
            state[_EMITS] = piece_id
        self._longest = max(map(len, model.surfaces))
        self._weights = [
            0.0 if model.is_bpe else -model.scores.get(n, 0.0)
            for n in range(len(model.surfaces))
        ]
        self._allowed = BoundedCache(
            MergeGrammar(model).allows if model.is_bpe else lambda pair: True,
            limit=200_000,
        )
        self._paths = BoundedCache(self.shortest_path)

        vocab_bytes = np.frombuffer(
            _CUT.join(model.surfaces[piece_id] for piece_id in model.scores), np.uint8
        )
        self._separates = np.ones(1 << 16, bool)
        self._separates[_byte_pairs(vocab_bytes)] = False

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the piece ids of each text.

        All paths converge on one state between two bytes that are never adjacent within a piece. Texts are
        split into segments at these points, and the shortest path of each segment is cached.
        """
        data = np.frombuffer(
            _TEXT_END.join([*map(self._model.normaliser, texts), b""]), np.uint8
        )
        paths, remainder = [bytearray()], b""
        for start in range(0, len(data), BATCH_BYTES):
            split_points = (
                np.flatnonzero(
                    self._separates[_byte_pairs(data[start : start + BATCH_BYTES + 1])]
                )
                + 1
            )
            delimited = np.insert(
                data[start : start + BATCH_BYTES], split_points, _CUT[0]
            ).tobytes()
            complete, _, remainder = (remainder + delimited).rpartition(_CUT)
            first, *rest = (
                b"".join(map(self._paths.__getitem__, t.split(_CUT)))
                for t in complete.split(_TEXT_END)
            )
            paths[-1] += first
            paths += map(bytearray, rest)
        return make_list_array(
            sizes_to_offsets([len(path) // 4 for path in paths]),
            np.frombuffer(b"".join(paths), np.int32),
        )

    def shortest_path(self, text: bytes) -> bytes:
        """Return the ids on the shortest path through the composition with ``text``, as native 32-bit integers.

        The composition is acyclic, so a single pass relaxes all arcs. One backpointer per position is enough:
        unigram weights are context-independent, and under the merge grammar each prefix has a single finite path.
        """
        lexicon = self._lexicon
        weights = self._weights
        allowed = self._allowed
        max_piece_len = self._longest
        distance = [0.0] + [math.inf] * len(text)
        backpointers = [_START] * (len(text) + 1)
        for start in range(len(text)):
            prefix_cost = distance[start]
            if prefix_cost == math.inf:
                continue
            previous_id = backpointers[start]
            state = lexicon
            end = start
            use_byte_fallback = True
            for byte in text[start : start + max_piece_len]:
                state = state.get(byte)
                if state is None:
                    break
                end += 1
                if _EMITS in state:
                    piece_id, use_byte_fallback = state[_EMITS], False
                    cost = prefix_cost + weights[piece_id]
                    if cost < distance[end] and allowed[previous_id, piece_id]:
                        distance[end], backpointers[end] = cost, piece_id
            if use_byte_fallback:
                distance[start + 1], backpointers[start + 1] = (
                    prefix_cost,
                    self._model.byte_ids[text[start]],
                )

        path = array("i")
        end = len(text)
        surfaces = self._model.surfaces
        while end:
            path.append(backpointers[end])
            end -= len(surfaces[backpointers[end]])
        path.reverse()
        return path.tobytes()


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``piece_ids`` column with the encoding of each document's full text.

    Null and empty texts produce no pieces. Out-of-vocabulary characters use byte fallback. Rows are encoded
    independently, regardless of id, and without a shuffle. Very long texts are processed in half-megabyte
    chunks, which does not affect the result. Empty input returns no rows.
    """
    return docs.withColumn(
        "piece_ids",
        apply_text_udf(lambda: Transducer(model).encode, "array<int>", as_bytes()),
    )


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``piece_ids``.

    A null list decodes to an empty string. Control ids are dropped, null and out-of-range ids become the model's
    unknown token, and invalid UTF-8 becomes U+FFFD. Decoding reverses encoding but not normalisation:
    "▁" is decoded as a space, and collapsed whitespace is not restored.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_build_decoder(model), batches)

    limit_arrow_batch_size(rows.sparkSession)
    return rows.withColumn(
        "decoded", F.arrow_udf(decode_batches, "string")(F.col("piece_ids"))
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF."""

    def build_batch_fn() -> Callable[[list[bytes]], pa.Array]:
        transducer = Transducer(model)
        decode_batch = _build_decoder(model)

        def round_trip(texts: list[bytes]) -> pa.Array:
            ids = transducer.encode(texts)
            return make_struct_array(piece_ids=ids, decoded=decode_batch(ids))

        return round_trip

    result = apply_text_udf(
        build_batch_fn, "piece_ids array<int>, decoded string", as_bytes()
    )
    return with_struct_fields(docs, result, ["piece_ids", "decoded"])


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    """Build a decoder that maps ids to bytes with a lookup table, then strips the dummy prefix space."""
    surfaces = pa.array(model.surfaces, pa.binary())

    def decode_batch(rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(model.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, model.unknown_id)
        offsets = sizes_to_offsets(pc.list_value_length(rows).fill_null(0).to_numpy())
        raw_texts = pc.binary_join(
            make_list_array(offsets, surfaces.take(ids)), pa.scalar(b"", pa.binary())
        ).to_pylist()
        dummy_prefix = b" " * model.normaliser.adds_space
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in raw_texts
            ],
            pa.string(),
        )

    return decode_batch
