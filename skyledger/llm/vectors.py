"""Integer vector utilities: quantisation, exact dot products, and per-query top-k selection."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.words import concat_ranges

NO_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``. Non-finite values become null; int64 overflow raises an error."""
    overflow_error = F.raise_error(
        F.lit("A quantised component does not fit a 64-bit integer.")
    )

    def quantise_component(x: Column) -> Column:
        return F.when(F.abs(scale * x) < 2.0**63, F.floor(scale * x)).when(
            F.abs(x) < math.inf, overflow_error
        )

    return F.transform(vector.cast("array<double>"), quantise_component)


def is_complete(vector: str) -> Column:
    """Check that the vector and all of its components are non-null."""
    return F.isnotnull(vector) & F.forall(vector, lambda x: x.isNotNull())


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert the vectors to a matrix with one row per vector, zero-padded to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = np.zeros(len(sizes) * width, np.int64)
    values[concat_ranges(np.arange(len(sizes)) * width, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return values.reshape(len(sizes), width)


def norms(values: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.linalg.norm(values.astype(np.float64), axis=1)


def select_exact_dtype(upper_bound: float) -> type:
    """Return the fastest dtype that computes integer dot products exactly up to ``upper_bound``."""
    return (
        np.float64
        if upper_bound < 2.0**52
        else np.int64 if upper_bound < 2.0**62 else object
    )


class TopKCandidates:
    """Tracks the ``scores`` and ``ids`` of each query's top ``k`` candidates. Ties are broken by the smaller id."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def to_beat(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's k-th best score, or ``NO_SCORE`` if it has fewer than ``k`` candidates."""
        return self.scores[query_indices, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top k. Raise ``OverflowError`` if a qualifying score does not fit in int64."""
        cutoff = self.to_beat(query_indices)
        qualifies = (
            (scores > cutoff)
            | (cutoff == NO_SCORE)
            | ((scores == cutoff) & (ids < self.ids[query_indices, -1]))
        )
        query_indices, ids, scores = (
            query_indices[qualifies],
            ids[qualifies],
            scores[qualifies],
        )
        if scores.dtype == object and any(abs(score) >= 2**63 for score in scores):
            raise OverflowError(
                "A score does not fit a 64-bit integer. Quantise the vectors in coarser steps."
            )
        updated_queries = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.concatenate([np.repeat(updated_queries, k), query_indices])
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids])
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores.astype(np.int64)]
        )
        order = np.lexsort((ids, ~scores, query_indices))
        top_k_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_k_indices],
            ids[top_k_indices],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate id and score of every occupied slot."""
        query_indices, ranks = np.nonzero(self.scores != NO_SCORE)
        return (
            query_indices,
            self.ids[query_indices, ranks],
            self.scores[query_indices, ranks],
        )
