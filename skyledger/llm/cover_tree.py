"""A cover tree for exact maximum inner product search within a score range.

An extra component gives all candidates the same norm (Bachrach et al., "Speeding Up the Xbox Recommender
System Using a Euclidean Transformation for Inner-Product Spaces", 2014). That component is zero for queries, so
scores are unchanged but now depend only on the angle between query and candidate. Each tree level (Beygelzimer,
Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006) covers the candidates with smaller spherical caps
than the level above. The angle to a cap's centre, plus or minus its radius, gives lower and upper bounds on
every score in the cap.
"""

import heapq
import io
import itertools
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from skyledger.llm.vectors import TopKCandidates, select_exact_dtype, norms
from skyledger.llm.words import sizes_to_offsets

# Factor by which the radius shrinks from one level to the next.
BASE = 1.3

# Smaller caps are not worth computing bounds for, so their candidates become leaves of the parent node.
_MIN_NODE_SIZE = 8
_ROUNDING_TOLERANCE = 1e-6
_PRIORITY_STEPS = 16
_QUERY_BATCH_SIZE = _LEAVES_AT_ONCE = 1024


@dataclass(frozen=True)
class Rows:
    """Vectors with their unique row ``numbers``, ``ids`` and ``labels``."""

    values: np.ndarray
    numbers: np.ndarray
    ids: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class RangeQueries(Rows):
    """Queries for other rows scoring from ``low`` to ``high``, with equal or different labels per ``same_label``."""

    low: np.ndarray
    high: np.ndarray
    same_label: bool


@dataclass(frozen=True)
class CoverTree(Rows):
    """An array-backed cover tree, with nodes in breadth-first order and candidates ordered by their parent node.

    Node ``i`` covers an angle of ``radii[i]`` around candidate ``centres[i]``. Its leaves are the candidates from
    ``leaves[i]`` up to ``leaves[i + 1]``, and its children the nodes from ``children[i]`` up to ``children[i + 1]``.
    """

    centres: np.ndarray
    radii: np.ndarray
    leaves: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, rows: Rows) -> "CoverTree":
        """Build a tree top-down from one or more rows."""
        points = _project_to_unit_sphere(rows.values)
        queue = deque([(0, np.arange(len(points)))])
        centres = []
        radii = []
        leaves = []
        child_counts = []
        while queue:
            centre, members = queue.popleft()
            radius = _cosines_to_angles(points[members] @ points[centre]).max()
            children = (
                list(_split_node(points, centre, members, radius / BASE))
                if radius > _ROUNDING_TOLERANCE
                else []
            )
            queue.extend(children)
            centres.append(centre)
            radii.append(radius)
            leaves.append(
                np.setdiff1d(
                    members,
                    np.concatenate(
                        [members[:0], *(covered for _, covered in children)]
                    ),
                )
            )
            child_counts.append(len(children))
        order = np.concatenate(leaves)
        node_arrays = (
            np.argsort(order)[centres],
            np.array(radii),
            sizes_to_offsets(list(map(len, leaves))),
            1 + sizes_to_offsets(child_counts),
        )
        return cls(
            rows.values[order],
            rows.numbers[order],
            rows.ids[order],
            rows.labels[order],
            *node_arrays,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree from the output of :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree's arrays, downcasting the vectors to the smallest dtype that fits."""
        min_dtype = np.min_scalar_type(min(self.values.min(), ~self.values.max(), -1))
        np.savez(
            buffer := io.BytesIO(),
            **vars(self) | {"values": self.values.astype(min_dtype)},
        )
        return buffer.getvalue()

    def search(self, queries: RangeQueries, top_k: TopKCandidates) -> int:
        """Update ``top_k`` with every candidate that could qualify, and return the number of exact scores computed."""
        max_scores = np.maximum(norms(queries.values) * norms(self.values).max(), 1)
        batches = np.split(
            np.arange(len(max_scores)),
            range(_QUERY_BATCH_SIZE, len(max_scores), _QUERY_BATCH_SIZE),
        )
        return sum(
            self._descend(queries, query_idx, max_scores, top_k)
            for query_idx in batches
        )

    def _descend(
        self,
        queries: RangeQueries,
        query_idx: np.ndarray,
        max_scores: np.ndarray,
        top_k: TopKCandidates,
    ) -> int:
        """Traverse best-first, prioritizing nodes whose upper bound is closest to the top of the query's score range.

        The gap is quantized to a few priority levels, so that queries with the same priority for a node
        share one matrix product. ``max_scores`` is the highest score possible given each query's norm.
        """
        lifo_counter = itertools.count(0, -1)
        num_scored = 0
        heap = [(0, next(lifo_counter), 0, query_idx, np.full(len(query_idx), np.inf))]
        while heap:
            _, _, node, query_idx, upper_bounds = heapq.heappop(heap)
            query_idx = query_idx[upper_bounds >= top_k.to_beat(query_idx)]
            if not len(query_idx):
                continue
            for start in range(
                self.leaves[node], self.leaves[node + 1], _LEAVES_AT_ONCE
            ):
                leaves = slice(
                    start, min(start + _LEAVES_AT_ONCE, self.leaves[node + 1])
                )
                num_scored += self._verify(
                    queries,
                    query_idx,
                    leaves,
                    select_exact_dtype(max_scores[query_idx].max()),
                    top_k,
                )

            children = np.arange(self.children[node], self.children[node + 1])
            scale = max_scores[query_idx]
            centres = self.values[self.centres[children]].astype(np.float64)
            radii = self.radii[children, None]
            angles = _cosines_to_angles(centres @ queries.values[query_idx].T / scale)
            upper_bounds = scale * (
                np.cos(np.maximum(angles - radii, 0)) + _ROUNDING_TOLERANCE
            )
            lower_bounds = scale * (
                np.cos(np.minimum(angles + radii, np.pi)) - _ROUNDING_TOLERANCE
            )
            low = np.maximum(queries.low[query_idx], top_k.to_beat(query_idx))
            high = queries.high[query_idx]
            child_pos, query_pos = np.nonzero(
                (upper_bounds >= low) & (lower_bounds <= high)
            )
            gaps = np.maximum(np.minimum(high, scale) - upper_bounds, 0) / scale
            priorities = (_PRIORITY_STEPS * gaps[child_pos, query_pos]).astype(np.int64)
            for key, group in _group_indices(priorities * len(children) + child_pos):
                priority, child = divmod(key, len(children))
                entry = (
                    children[child],
                    query_idx[query_pos[group]],
                    upper_bounds[child, query_pos[group]],
                )
                heapq.heappush(heap, (priority, next(lifo_counter), *entry))
        return num_scored

    def _verify(
        self,
        queries: RangeQueries,
        query_idx: np.ndarray,
        leaves: slice,
        dtype: type,
        top_k: TopKCandidates,
    ) -> int:
        scores = (
            queries.values[query_idx].astype(dtype)
            @ self.values[leaves].astype(dtype).T
        )
        low = np.maximum(queries.low[query_idx], top_k.to_beat(query_idx))
        label_mask = (
            queries.labels[query_idx, None] == self.labels[leaves]
        ) == queries.same_label
        # Clip scores to the int64 range, so that an unbounded score range does not exclude those that overflow it.
        clipped = np.clip(scores, -(2**63), 2**63 - 1) if dtype is object else scores
        query_pos, leaf_pos = np.nonzero(
            label_mask
            & (clipped >= low[:, None])
            & (clipped <= queries.high[query_idx, None])
        )
        not_self = (
            queries.numbers[query_idx[query_pos]] != self.numbers[leaves][leaf_pos]
        )
        top_k.offer(
            query_idx[query_pos[not_self]],
            self.ids[leaves][leaf_pos[not_self]],
            scores[query_pos[not_self], leaf_pos[not_self]],
        )
        return scores.size


def _project_to_unit_sphere(values: np.ndarray) -> np.ndarray:
    """Divide the vectors by the largest norm and append a component that gives each one unit length."""
    row_norms = norms(values)
    max_norm = max(row_norms.max(), 1)
    return np.column_stack(
        [values / max_norm, np.sqrt(1 - (row_norms / max_norm) ** 2)]
    )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def _split_node(
    points: np.ndarray, centre: int, members: np.ndarray, radius: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Split a node into (centre, members) children, assigning each member to its nearest centre.

    Centres are more than ``radius`` apart, starting with the node's own.
    """
    member_points = points[members]
    min_cosine = np.cos(radius)
    assignments = np.full(len(members), centre)
    best_cosines = member_points @ points[centre]
    while best_cosines[farthest := best_cosines.argmin()] < min_cosine:
        cosines = member_points @ member_points[farthest]
        assignments[cosines > best_cosines] = members[farthest]
        np.maximum(best_cosines, cosines, out=best_cosines)
    return (
        (child_centre, members[indices])
        for child_centre, indices in _group_indices(assignments)
        if len(indices) >= _MIN_NODE_SIZE
    )
