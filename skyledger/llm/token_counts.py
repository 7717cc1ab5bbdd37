"""Count WordPiece tokens in linear time, without materialising the pieces.

The vocabulary is stored as a trie with failure links (Song et al., "Fast WordPiece Tokenization", 2021). Each
node records how many longest matches are complete on a mismatch and which node represents the remaining
suffix, so no character is read twice.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from skyledger.llm.batches import (
    BoundedCache,
    as_bytes,
    apply_text_udf,
    make_struct_array,
    with_struct_fields,
)

CONTINUATION_PREFIX = "##"

# Unicode punctuation and ASCII symbols. Each such character is treated as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_RE = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")

_WORD_START, _WITHIN_WORD, _NOWHERE = 0, 1, -1

# A word's token count and unknown count are packed into one integer, so a single sum aggregates both.
_UNKNOWN_SHIFT = 32
_UNKNOWN_WORD = 1 + (1 << _UNKNOWN_SHIFT)


def read_vocabulary(path: str) -> list[str]:
    """Read the pieces from a ``vocab.txt``, a WordPiece tokenizer's JSON file or a SentencePiece ``.model``.

    SentencePiece marks word-initial pieces, so its unmarked pieces are converted to continuations. Its unmarked
    single-character pieces are allowed at any position.
    """
    if path.endswith(".json"):
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if (
            model["type"] != "WordPiece"
            or model["continuing_subword_prefix"] != CONTINUATION_PREFIX
        ):
            raise ValueError(
                f"{path} does not hold a WordPiece vocabulary with {CONTINUATION_PREFIX} continuations."
            )
        return list(model["vocab"])
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = model.is_control, model.is_unknown, model.is_byte
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    initial_pieces = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    }
    continuation_pieces = {
        CONTINUATION_PREFIX + piece for piece in pieces if not piece.startswith("▁")
    }
    return sorted((initial_pieces | continuation_pieces) - {""})


@dataclass(frozen=True)
class Automaton:
    """A trie storing each node's ``children``, ``failure`` link and number of pieces ``popped`` along that link."""

    children: list[dict[str, int]]
    failure: list[int]
    popped: list[int]

    @classmethod
    def compile(cls, vocabulary: Iterable[str]) -> "Automaton":
        """Build the trie, then compute its failure links breadth-first."""
        children, terminal_nodes = [{}, {}], set()
        for piece in vocabulary:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _WITHIN_WORD if is_continuation else _WORD_START
            for character in piece[len(CONTINUATION_PREFIX) * is_continuation :]:
                if character not in children[node]:
                    children[node][character] = len(children)
                    children.append({})
                node = children[node][character]
            terminal_nodes.add(node)

        failure = [_NOWHERE] * len(children)
        popped = [0] * len(children)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], popped[node] = _WITHIN_WORD, 1
                    continue
                fallback, count = failure[parent], popped[parent]
                while fallback != _NOWHERE and character not in children[fallback]:
                    fallback, count = failure[fallback], count + popped[fallback]
                if fallback != _NOWHERE:
                    failure[node], popped[node] = children[fallback][character], count
        return cls(children, failure, popped)

    def count(self, word: str) -> int | None:
        """Count a word's pieces using greedy longest matching, or return ``None`` if it cannot be tokenised."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, total = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                total += popped[node]
                node = failure[node]
                if node == _NOWHERE:
                    return None
            node = children[node][character]
        while node != _WITHIN_WORD:
            total += popped[node]
            node = failure[node]
            if node == _NOWHERE:
                return None
        return total


def with_token_counts(
    docs: DataFrame, vocabulary: Iterable[str], lower_case: bool = False
) -> DataFrame:
    """Add ``n_tokens`` (total tokens) and ``n_unknown`` (words mapped to the unknown token) to the documents.

    Words are split on whitespace and around each punctuation mark, and have no length limit. A word that cannot
    be tokenised with the vocabulary counts as one unknown token. Null and empty texts have no tokens. Rows are
    counted independently, regardless of id, and without a shuffle. An empty table returns no rows.
    """
    automaton = Automaton.compile(vocabulary)

    def count_chunk(chunk: bytes) -> int:
        text = chunk.decode(errors="replace")
        text = text.lower() if lower_case else text
        if text.isalpha():
            return automaton.count(text) or _UNKNOWN_WORD
        return sum(
            automaton.count(word) or _UNKNOWN_WORD for word in _WORD_RE.findall(text)
        )

    def make_counter() -> Callable[[list[bytes]], pa.Array]:
        cached_count = BoundedCache(count_chunk).__getitem__

        def count_texts(texts: list[bytes]) -> pa.Array:
            packed_counts = np.array(
                [sum(map(cached_count, text.split())) for text in texts], np.int64
            )
            return make_struct_array(
                n_tokens=packed_counts % (1 << _UNKNOWN_SHIFT),
                n_unknown=packed_counts >> _UNKNOWN_SHIFT,
            )

        return count_texts

    counts = apply_text_udf(make_counter, "n_tokens long, n_unknown long", as_bytes())
    return with_struct_fields(docs, counts, ["n_tokens", "n_unknown"])
