"""Exact TF-IDF cosine nearest-neighbour search over a block-max inverted index, memory-mapped from shared storage.

The index stores each term's maximum weight in each block of examples (Ding and Suel, "Faster Top-k Document
Retrieval Using Block-Max Indexes", 2011), so a search can skip blocks that cannot contain a neighbour. The posting
lists of the most frequent terms are nearly full, so they are stored as columns of a dense matrix instead.

Postings hold only term frequencies. Term weights and example norms are stored separately, once per *view*,
so that all cross-validation folds can share one index.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.words import (
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    count_distinct_keys,
)
from skyledger.sources import task_files

# Minimum examples per block, and the limit on stored upper bounds. Blocks grow as needed to meet that limit.
_BLOCK_EXAMPLES, _MOST_BOUNDS = 64, 1 << 22

# Maximum number of terms in the dense matrix, and the fraction of examples a term must exceed to qualify.
_MOST_COLUMNS, _LEAST_COLUMN_SHARE = 512, 0.05

# Adjacent blocks are scanned together with the best block if their upper bounds reach this fraction of its bound.
_PROMISING_RATIO = 0.25
_QUERIES_AT_ONCE, _EXAMPLES_AT_ONCE = 128, 512

# Upper bounds and initial estimates are single precision, so only prune scores below this fraction of the threshold.
_THRESHOLD_SAFETY_FACTOR = 1 - 1e-4


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR format: row ``i`` is ``terms`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the rows at the given indices."""
        sizes = np.diff(self.bounds)[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return Vectors(
            sizes_to_offsets(sizes), self.terms[indices], self.values[indices]
        )

    def damped(self) -> np.ndarray:
        """Convert the raw counts in ``values`` to sublinear term frequencies, ``1 + log(count)``."""
        return (1 + np.log(self.values, dtype=np.float64)).astype(np.float32)


@dataclass(frozen=True)
class SharedArray:
    """A file-backed array. Only its metadata is serialized with a task, and tasks on one machine share its pages."""

    path: str
    dtype: np.dtype
    shape: tuple[int, ...]

    @classmethod
    def write(cls, path: str, array: np.ndarray) -> "SharedArray":
        """Write the array to a fully qualified path."""
        task_files.write_if_absent(path, array.ravel().view(np.uint8).data)
        return cls(path, array.dtype, array.shape)

    def mapped(self) -> np.ndarray:
        """Return the array as a read-only memory map."""
        if 0 in self.shape:
            return np.empty(self.shape, self.dtype)
        return np.frombuffer(task_files.mapped(self.path), self.dtype).reshape(
            self.shape
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index of examples, stored in numbered slots with their ``ids`` and ``labels``.

    Term ``t`` is stored in column ``columns[t]`` of ``matrix`` or, if that is negative, in a posting list of
    ``slots`` and ``frequencies``. Its postings in block ``b`` begin at ``starts[b, t]``, and ``highest[t, b]`` is an
    upper bound on their normalized frequencies. For each view, ``weights`` holds the weight of each term and
    ``scales`` the inverse norm of each example.
    """

    ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    scales: np.ndarray
    blocks: np.ndarray
    columns: np.ndarray
    matrix: np.ndarray
    starts: np.ndarray
    highest: np.ndarray
    slots: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def build(
        cls,
        counts: Vectors,
        ids: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        visible: np.ndarray,
    ) -> "BlockMaxIndex":
        """Index the examples' term ``counts``. Row ``v`` of ``visible`` marks the examples searchable in view ``v``."""
        num_terms = weights.shape[1]
        nonempty_rows = np.flatnonzero(np.diff(counts.bounds))
        doc_freqs = np.bincount(counts.terms, minlength=num_terms).astype(np.int32)
        # Cluster examples by label and most common term (a proxy for language) to keep other blocks' bounds low.
        max_doc_freqs = np.maximum.reduceat(
            doc_freqs[counts.terms], counts.bounds[nonempty_rows]
        )
        rows = nonempty_rows[
            np.lexsort((ids[nonempty_rows], max_doc_freqs, labels[nonempty_rows]))
        ]
        block_size = max(
            _BLOCK_EXAMPLES, math.ceil(len(rows) * num_terms / _MOST_BOUNDS)
        )
        blocks = np.append(np.arange(0, len(rows), block_size), len(rows))

        dense_terms = np.argsort(-doc_freqs, kind="stable")[:_MOST_COLUMNS]
        dense_terms = dense_terms[
            doc_freqs[dense_terms] > _LEAST_COLUMN_SHARE * len(rows)
        ]
        doc_freqs[dense_terms] = 0
        index = cls(
            ids=ids[rows],
            labels=labels[rows],
            weights=weights,
            scales=visible[:, rows].astype(np.float64),
            blocks=blocks,
            columns=np.full(num_terms, -1, np.int16),
            matrix=np.zeros((len(rows), len(dense_terms)), np.float32),
            starts=np.zeros(
                (len(blocks), num_terms), np.min_scalar_type(doc_freqs.sum())
            ),
            highest=np.zeros((num_terms, len(blocks) - 1), np.float32),
            slots=np.zeros(doc_freqs.sum(), np.min_scalar_type(len(rows))),
            frequencies=np.zeros(doc_freqs.sum(), np.float32),
        )
        index.columns[dense_terms], index.starts[0] = (
            np.arange(len(dense_terms)),
            sizes_to_offsets(doc_freqs)[:-1],
        )
        for block, (start, stop) in enumerate(zip(blocks, blocks[1:])):
            index.starts[block + 1] = index.starts[block]
            for offset in range(start, stop, _EXAMPLES_AT_ONCE):
                index._append(
                    block,
                    offset,
                    counts.take(rows[offset : min(offset + _EXAMPLES_AT_ONCE, stop)]),
                )
        return index

    def write(self, directory: str) -> dict[str, SharedArray]:
        """Write the index to a fully qualified directory, to be loaded with :meth:`mapped`."""
        return {
            name: SharedArray.write(f"{directory}/{name}", array)
            for name, array in vars(self).items()
        }

    @classmethod
    def mapped(cls, shared_arrays: dict[str, SharedArray]) -> "BlockMaxIndex":
        """Memory-map an index saved by :meth:`write`."""
        return cls(**{name: array.mapped() for name, array in shared_arrays.items()})

    def search(
        self, counts: Vectors, k: int, view: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and cosines of the ``k`` nearest examples to each row of term ``counts``, nearest first.

        Ties are broken by the smaller id. Neighbours must share a term with the query; unused entries have cosine 0.
        """
        top_slots = np.zeros((len(counts), k), np.int64)
        top_cosines = np.zeros((len(counts), k))
        for offset in range(0, len(counts), _QUERIES_AT_ONCE):
            batch = counts.take(
                np.arange(offset, min(offset + _QUERIES_AT_ONCE, len(counts)))
            )
            dense, sparse = self._factors(batch, view)
            estimates = dense.astype(np.float32) @ self.matrix.T
            estimates *= self.scales[view].astype(np.float32)
            for i, (start, stop) in enumerate(zip(sparse.bounds, sparse.bounds[1:])):
                query = _Query(
                    dense[i],
                    sparse.terms[start:stop],
                    sparse.values[start:stop],
                    estimates[i],
                    view,
                )
                slots, cosines = self._nearest(query, k)
                (
                    top_slots[offset + i, : len(slots)],
                    top_cosines[offset + i, : len(slots)],
                ) = (slots, cosines)
        return top_slots, top_cosines

    def _append(self, block: int, start_slot: int, counts: Vectors) -> None:
        """Append examples to ``block`` starting at ``start_slot``, which must be its next free slot."""
        row_ids = offsets_to_run_ids(counts.bounds)
        frequencies = counts.damped().astype(np.float64)
        scales = self.scales[:, start_slot : start_slot + len(counts)]
        norms = np.sqrt(
            [
                np.bincount(row_ids, (frequencies * weights[counts.terms]) ** 2)
                for weights in self.weights
            ]
        )
        scales /= np.where(norms > 0, norms, np.inf)

        columns = self.columns[counts.terms]
        dense_idx = np.flatnonzero(columns >= 0)
        sparse_idx = np.flatnonzero(columns < 0)
        self.matrix[start_slot + row_ids[dense_idx], columns[dense_idx]] = frequencies[
            dense_idx
        ]
        sparse_idx = sparse_idx[np.argsort(counts.terms[sparse_idx], kind="stable")]
        terms, sizes = count_distinct_keys(counts.terms[sparse_idx])
        starts = self.starts[block + 1, terms].astype(np.int64)
        positions = concat_ranges(starts, sizes)
        self.slots[positions], self.frequencies[positions] = (
            start_slot + row_ids[sparse_idx],
            frequencies[sparse_idx],
        )
        self.starts[block + 1, terms] = starts + sizes
        normalized = frequencies[sparse_idx] * scales.max(axis=0)[row_ids[sparse_idx]]
        term_maxima = np.maximum.reduceat(normalized, sizes_to_offsets(sizes)[:-1])
        self.highest[terms, block] = np.maximum(self.highest[terms, block], term_maxima)

    def _factors(self, counts: Vectors, view: int) -> tuple[np.ndarray, Vectors]:
        """Return each query's multipliers for normalized example frequencies: dense (matrix) and sparse (postings)."""
        row_ids = offsets_to_run_ids(counts.bounds)
        weights = self.weights[view][counts.terms]
        columns = self.columns[counts.terms]
        tfidf = counts.damped().astype(np.float64) * weights
        norms = np.sqrt(np.bincount(row_ids, tfidf**2))
        factors = tfidf * weights / np.where(norms > 0, norms, np.inf)[row_ids]
        dense = np.zeros((len(counts), self.matrix.shape[1]))
        sparse_idx = np.flatnonzero(columns < 0)
        dense[row_ids[columns >= 0], columns[columns >= 0]] = factors[columns >= 0]
        return dense, Vectors(
            np.searchsorted(sparse_idx, counts.bounds),
            counts.terms[sparse_idx],
            factors[sparse_idx],
        )

    def _nearest(self, query: "_Query", k: int) -> tuple[np.ndarray, np.ndarray]:
        block_maxima = self.highest.take(query.terms, axis=0)
        upper_bounds = (
            np.maximum.reduceat(query.estimates, self.blocks[:-1])
            + query.factors @ block_maxima
        )
        upper_bounds = [*upper_bounds.tolist(), 0]
        slots = np.empty(0, np.int64)
        cosines = np.empty(0)
        threshold = 0
        while (max_bound := max(upper_bounds)) > threshold * _THRESHOLD_SAFETY_FACTOR:
            start = stop = upper_bounds.index(max_bound)
            while upper_bounds[start - 1] >= _PROMISING_RATIO * max_bound:
                start -= 1
            while upper_bounds[stop] >= _PROMISING_RATIO * max_bound:
                stop += 1
            upper_bounds[start:stop] = [0] * (stop - start)
            new_slots, new_cosines = self.leading_in(query, start, stop, k, threshold)
            slots = np.concatenate([slots, new_slots])
            cosines = np.concatenate([cosines, new_cosines])
            top_k = np.lexsort((self.ids[slots], -cosines))[:k]
            slots, cosines = slots[top_k], cosines[top_k]
            threshold = cosines[-1] if len(top_k) == k else 0
        return slots, cosines

    def leading_in(
        self, query: "_Query", start: int, stop: int, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and cosines of the top-``k`` candidates in a block range that may reach ``threshold``."""
        start_slot = self.blocks[start]
        stop_slot = self.blocks[stop]
        offsets = np.empty(2 * len(query.terms), np.int64)
        offsets[::2], offsets[1::2] = self.starts[start].take(query.terms), self.starts[
            stop
        ].take(query.terms)
        products = query.factors.repeat(offsets[1::2] - offsets[::2])
        products *= _gather_slices(self.frequencies, offsets)
        sparse_scores = np.zeros(stop_slot)
        np.add.at(
            sparse_scores, _gather_slices(self.slots, offsets).astype(np.intp), products
        )

        scales = self.scales[query.view]
        estimates = sparse_scores[start_slot:] * scales[start_slot:stop_slot]
        estimates += query.estimates[start_slot:stop_slot]
        if len(estimates) >= k:
            # The maxima of k disjoint groups are k distinct examples, so the smallest is a lower bound on the k-th best.
            threshold = max(
                threshold,
                estimates[: len(estimates) // k * k].reshape(k, -1).max(axis=1).min(),
            )
        candidates = np.flatnonzero(estimates > threshold * _THRESHOLD_SAFETY_FACTOR)
        if len(candidates) > k:
            candidates = candidates[
                estimates[candidates]
                >= np.partition(estimates[candidates], -k)[-k]
                * _THRESHOLD_SAFETY_FACTOR
            ]
        candidates += start_slot
        return candidates, (
            (sparse_scores[candidates] + self.matrix[candidates] @ query.common)
            * scales[candidates]
        ).round(12)


@dataclass(frozen=True)
class _Query:
    """A query's multipliers: ``common`` for the dense terms and ``factors`` for the sparse ``terms``.

    ``estimates`` holds each slot's partial score over the dense terms.
    """

    common: np.ndarray
    terms: np.ndarray
    factors: np.ndarray
    estimates: np.ndarray
    view: int


def _gather_slices(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the slices of ``values`` given by ascending (start, stop) pairs in ``offsets``.

    Viewing the slices as Arrow binary strings lets each one be copied in bulk.
    """
    if not len(offsets):
        return values[:0]
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
        np.arange(0, len(offsets), 2)
    )
    return np.frombuffer(
        slices.buffers()[2], values.dtype, slices.total_values_length // values.itemsize
    )
