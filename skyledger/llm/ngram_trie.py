"""One shard of a Kneser-Ney smoothed n-gram model, stored as a trie of Elias-Fano sequences.

Each context length has two levels: one of contexts, each a child of the context that is one word shorter, and
one of their successors. After the first level, a successor is identified by its rank among the successors of
the shorter context, which is much smaller than its word id (Pibiri and Venturini, "Efficient Data Structures
for Massive N-Gram Datasets", 2017).

Probabilities are stored as *lifts*: the quantised log ratio of the conditional probability to the word's unigram
probability. Lifts and back-off weights are therefore integers, so their sum does not depend on summation order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from skyledger.llm.elias_fano import (
    EliasFano,
    BitPackedArray,
    pack_arrays,
    unpack_arrays,
)
from skyledger.llm.ngrams import (
    RARE_FLAG,
    Lexicon,
    argsort_ngrams,
    to_dense_ids,
    is_run_start,
)
from skyledger.llm.words import GOLDEN_RATIO_64, sizes_to_offsets, mix64

# Quantisation steps per factor of ten. Stored values are within 2% of the exact values.
QUANTISATION_STEPS = 64

# Additive smoothing for the unigram model: added to every word's count, and once for all unseen words combined.
PSEUDOCOUNT = 0.1


def base_probability(counts: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Return the smoothed unigram probabilities for the given word counts."""
    return (counts + PSEUDOCOUNT) / (
        lexicon.total + PSEUDOCOUNT * (lexicon.distinct + 1)
    )


@dataclass(frozen=True)
class _NgramTable:
    """Sorted, distinct n-grams of one order, with their ``counts`` and indices into the lower order (``shorter``)."""

    grams: np.ndarray
    counts: np.ndarray
    shorter: np.ndarray | None

    def contexts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, total count and number of successors of each context."""
        starts = np.flatnonzero(is_run_start(self.grams[:-1]))
        return (
            starts,
            np.add.reduceat(self.counts, starts),
            np.diff(starts, append=len(self.counts)),
        )


class ShardCounts:
    """A shard's n-gram counts for every order. Lower orders use continuation counts (distinct preceding words)."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, lexicon: Lexicon):
        self._lexicon = lexicon
        ids, self._first_rare, self._rare = to_dense_ids(grams)
        ids, self._orders = ids.astype(np.int32), []
        while len(ids) > 2:
            suffixes = np.delete(ids, -2, axis=0)
            sort_idx = argsort_ngrams(suffixes)
            is_start = is_run_start(suffixes.take(sort_idx, axis=1))
            suffix_idx = np.empty(len(sort_idx), np.int32)
            suffix_idx[sort_idx] = np.cumsum(is_start) - 1
            self._orders.insert(0, _NgramTable(ids, counts, suffix_idx))
            ids = suffixes.take(sort_idx[is_start], axis=1)
            counts = np.bincount(suffix_idx)
        self._orders.insert(0, _NgramTable(ids, counts, None))

    def __len__(self) -> int:
        return len(self._orders[-1].counts)

    def partial_sums(self) -> Iterator[np.ndarray]:
        """Yield this shard's partial aggregates for smoothing, as arrays with one key row and two value rows.

        A rare word's key has zero values and requests that word's global count. The key ``-n`` holds the number of
        n-grams seen once and twice. The key of a context that spans shards holds its total count and number of
        successors.
        """
        rare_keys = self._rare[
            np.flatnonzero(np.bincount(self._orders[0].grams[-1])[self._first_rare :])
        ]
        yield np.pad(rare_keys[None], ((0, 2), (0, 0)))
        for table in self._orders:
            yield np.array(
                [
                    [-len(table.grams)],
                    [np.sum(table.counts == 1)],
                    [np.sum(table.counts == 2)],
                ]
            )
            starts, totals, num_successors = table.contexts()
            cross_shard, keys = self._spread_contexts(table, starts)
            yield np.array([keys, totals[cross_shard], num_successors[cross_shard]])

    def trie(self, get_global_sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Build this shard's serialised :class:`Trie`, given a lookup of :meth:`partial_sums` summed over all shards."""
        codes = self._codes(self._orders[0].grams[-1])
        word_counts = self._lexicon.count_of(codes)
        word_counts[codes >= RARE_FLAG] = get_global_sums(codes[codes >= RARE_FLAG])[0]
        unigram_prob = probability = base_probability(word_counts, self._lexicon)
        parent = np.zeros(len(codes), np.int32)
        num_parents = 1
        label = self._orders[0].grams[-1]

        highest_order = self._orders[-1]
        prev_word_counts = np.bincount(
            highest_order.grams[0],
            highest_order.counts,
            self._first_rare + len(self._rare),
        ).astype(np.int64)
        first_rare = np.array([self._first_rare], np.uint64)
        parts = [
            first_rare,
            EliasFano.encode(self._rare - RARE_FLAG),
            BitPackedArray.encode(prev_word_counts[self._first_rare :]),
        ]
        for table in self._orders:
            if table.shorter is not None:
                unigram_prob = unigram_prob[table.shorter]
                probability = probability[table.shorter]
                parent = parent[table.shorter]
                label = label[table.shorter]
            starts, totals, sizes = table.contexts()
            cross_shard, keys = self._spread_contexts(table, starts)
            num_successors = sizes.copy()
            totals[cross_shard], num_successors[cross_shard] = get_global_sums(keys)
            # Ney's discount estimate, with one added to both counts to keep it strictly between 0 and 1.
            (n1,), (n2,) = get_global_sums(np.array([-len(table.grams)]))
            discount = (n1 + 1) / (n1 + 1 + 2 * (n2 + 1))
            backoff = discount * num_successors / totals
            context = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
            probability = (table.counts - discount) / totals[context] + backoff[
                context
            ] * probability
            child_counts = np.bincount(parent[starts], minlength=num_parents)
            parts.append(
                _TrieLevel.encode(child_counts, table.grams[-2, starts], backoff)
            )
            parts.append(_TrieLevel.encode(sizes, label, probability / unigram_prob))
            parent = context
            num_parents = len(starts)
            label = np.arange(len(context)) - starts[context]
        return pack_arrays(parts)

    def _codes(self, ids: np.ndarray) -> np.ndarray:
        codes = ids.astype(np.int64)
        is_rare = ids >= self._first_rare
        codes[is_rare] = self._rare[ids[is_rare] - self._first_rare]
        return codes

    def _spread_contexts(
        self, table: _NgramTable, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and hash keys of contexts that may span shards. The keys are below all word keys."""
        word_ids, inverse = _unique_with_inverse(table.grams[0, starts])
        cross_shard = np.flatnonzero(
            self._lexicon.is_spread(self._codes(word_ids))[inverse]
        )
        keys = np.zeros(len(cross_shard), np.uint64)
        for row in table.grams[:-1]:
            keys = mix64(
                keys
                + GOLDEN_RATIO_64
                + self._codes(row[starts[cross_shard]]).view(np.uint64)
            )
        return cross_shard, (keys >> 2).view(np.int64)


class Trie:
    """A shard's trie levels and rare-word dictionary, read in place from the serialised array."""

    def __init__(self, words: np.ndarray):
        first_rare, rare_keys, rare_counts, *levels = unpack_arrays(words)
        self._first_rare = int(first_rare[0])
        self._rare = EliasFano(rare_keys)
        self._followed = BitPackedArray(rare_counts)
        self._levels = list(
            zip(map(_TrieLevel, levels[::2]), map(_TrieLevel, levels[1::2]))
        )

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's quantised lift, and the count of its second-to-last word if rare (otherwise 0).

        Each matching context supplies the successor's lift if it has one, or adds its back-off weight to the
        current lift. N-grams may be in any order, but sorted input needs less sorting internally.
        """
        ids = self._ids(grams)
        lifts, counts = np.zeros((2, grams.shape[1]), np.int64)
        after_rare = np.flatnonzero(ids[0] >= self._first_rare)
        counts[after_rare] = self._followed[ids[0, after_rare] - self._first_rare]

        active = np.arange(len(lifts))
        context = np.zeros_like(lifts)
        label = ids[-1]
        for context_words, (contexts, successors) in zip(ids, self._levels):
            context_hits, context, _ = contexts.find(context, context_words[active])
            active = active[context_hits]
            label = label[context_hits]
            lifts[active] += contexts.values[context]
            successor_hits, node, rank = successors.find(context, label)
            lifts[active[successor_hits]] = successors.values[node]
            label = np.full(len(active), -1)
            label[successor_hits] = rank
        return lifts, counts

    def _ids(self, codes: np.ndarray) -> np.ndarray:
        """Map word codes to shard-local ids, using -1 for words known to be absent from the shard."""
        ids = np.where(codes < self._first_rare, codes, -1)
        is_rare = codes >= RARE_FLAG
        keys, inverse = np.unique(codes[is_rare], return_inverse=True)
        rank, is_known = self._rare.successor(keys - RARE_FLAG)
        ids[is_rare] = np.where(is_known, self._first_rare + rank, -1)[inverse]
        return ids


class _TrieLevel:
    """Trie nodes grouped by parent and sorted by label within each group, each with a quantised value.

    Elias-Fano encoding needs monotonic sequences. The group pointers already are; the labels are made monotonic
    by offsetting each group past the last label of the previous group.
    """

    def __init__(self, words: np.ndarray):
        pointers, labels, values = unpack_arrays(words)
        self._pointers = EliasFano(pointers)
        self._labels = EliasFano(labels)
        self.values = BitPackedArray(values)

    @staticmethod
    def encode(
        child_counts: np.ndarray, labels: np.ndarray, factors: np.ndarray
    ) -> np.ndarray:
        """Serialise a level from each parent's child count and each node's label and unquantised factor."""
        pointers = sizes_to_offsets(child_counts)
        deltas = np.diff(labels, prepend=0)
        group_starts = pointers[:-1][child_counts > 0]
        deltas[group_starts] = labels[group_starts] + 1
        quantised = np.rint(QUANTISATION_STEPS * np.log10(factors)).astype(np.int64)
        return pack_arrays(
            [
                EliasFano.encode(pointers),
                EliasFano.encode(sizes_to_offsets(deltas)),
                BitPackedArray.encode(quantised),
            ]
        )

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up (parent, label) pairs and return the input index, node id and sibling rank of each match."""
        valid_idx = np.flatnonzero(labels >= 0)
        label_bits = int(labels.max(initial=0)).bit_length()
        pairs, pair_idx = _unique_with_inverse(
            parents[valid_idx] << label_bits | labels[valid_idx]
        )
        parents, parent_idx = _unique_with_inverse(pairs >> label_bits)
        start, stop = self._pointers.with_next(parents)
        label_offset, first_label = self._labels.with_next(start)

        # Most parents have few children, so checking the first child often avoids a search.
        label = pairs & ((1 << label_bits) - 1)
        delta = label - (first_label - label_offset - 1)[parent_idx]
        start, size = start[parent_idx], (stop - start)[parent_idx]
        rank, is_match = np.zeros_like(label), delta == 0
        pending = np.flatnonzero((delta > 0) & (size > 1))
        bounds = start[pending] + 2, start[pending] + 2 + np.minimum(
            size[pending] - 1, delta[pending]
        )
        position, is_match[pending] = self._labels.successor(
            first_label[parent_idx[pending]] + delta[pending], bounds
        )
        rank[pending] = position - 1 - start[pending]
        hits = np.flatnonzero((is_match & (size > 0))[pair_idx])
        return valid_idx[hits], (start + rank)[pair_idx[hits]], rank[pair_idx[hits]]


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and inverse indices. Values are sorted so that a level is read sequentially."""
    sort_idx = (
        argsort_ngrams(values[None])
        if (values[1:] < values[:-1]).any()
        else slice(None)
    )
    values, inverse = values[sort_idx], np.empty_like(values)
    is_start = is_run_start(values[None])
    inverse[sort_idx] = np.cumsum(is_start) - 1
    return values[is_start], inverse
