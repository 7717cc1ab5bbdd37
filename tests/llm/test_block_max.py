import numpy as np
import pytest

from skyledger.llm import block_max
from skyledger.llm.block_max import BlockMaxIndex, Vectors
from skyledger.llm.words import sizes_to_offsets

EXAMPLES, QUERIES, TERMS = 1_300, 200, 60


def to_sparse_vectors(counts):
    return Vectors(
        sizes_to_offsets((counts > 0).sum(axis=1)),
        np.nonzero(counts)[1],
        counts[counts > 0],
    )


def generate_term_counts(rng):
    """Generate a term count matrix with a long tail of rare terms, some empty rows and many duplicate rows."""
    shape = (EXAMPLES + QUERIES, TERMS)
    return rng.integers(1, 4, shape) * (
        rng.random(shape) < 0.3 / np.arange(1, TERMS + 1) ** 0.6
    )


def assert_exact_top_k(index, view, counts, ids, weights, visible, k=9):
    dense = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * weights
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-30)
    all_cosines = (dense[EXAMPLES:] @ dense[:EXAMPLES].T).round(12) * visible
    for cosines, slots, actual_cosines in zip(
        all_cosines, *index.search(to_sparse_vectors(counts[EXAMPLES:]), k, view)
    ):
        expected_rows = [
            row for row in np.lexsort((ids, -cosines))[:k] if cosines[row] > 0
        ]
        assert (
            index.ids[slots[actual_cosines > 0]].tolist() == ids[expected_rows].tolist()
        )
        assert actual_cosines[actual_cosines > 0] == pytest.approx(
            cosines[expected_rows]
        )


def test_persisted_index_returns_exact_top_k_for_each_view(tmp_path, monkeypatch):
    monkeypatch.setattr(block_max, "_EXAMPLES_AT_ONCE", 25)
    rng = np.random.default_rng(3)
    counts = generate_term_counts(rng)
    ids = rng.permutation(EXAMPLES)
    weights = rng.uniform(1, 5, (3, TERMS)) * rng.choice([0, 1, 1, 1, 8], (3, TERMS))
    visible = rng.random((3, EXAMPLES)) < [[1], [0.8], [0.01]]
    persisted_index = BlockMaxIndex.build(
        to_sparse_vectors(counts[:EXAMPLES]), ids, ids % 2, weights, visible
    ).write(f"file:{tmp_path}")
    for view in range(3):
        assert_exact_top_k(
            BlockMaxIndex.mapped(persisted_index),
            view,
            counts,
            ids,
            weights[view],
            visible[view],
        )


def test_search_prunes_blocks_without_high_weight_query_terms(monkeypatch):
    rng = np.random.default_rng(4)
    counts = generate_term_counts(rng)
    ids = np.arange(EXAMPLES)
    has_high_weight_terms = np.append(ids % 10 == 0, np.ones(QUERIES, bool))
    counts[:, 0], counts[:, -4:] = (
        1,
        rng.integers(1, 4, (len(counts), 4)) * has_high_weight_terms[:, None],
    )
    weights = np.append(np.ones(TERMS - 4), [8] * 4)
    visible = np.ones(EXAMPLES, bool)
    index = BlockMaxIndex.build(
        to_sparse_vectors(counts[:EXAMPLES]),
        ids,
        has_high_weight_terms[:EXAMPLES],
        weights[None],
        visible[None],
    )
    blocks_scanned = []
    original_leading_in = BlockMaxIndex.leading_in

    def spy_leading_in(self, query, first, stop, *args):
        blocks_scanned.append(stop - first)
        return original_leading_in(self, query, first, stop, *args)

    monkeypatch.setattr(BlockMaxIndex, "leading_in", spy_leading_in)
    assert_exact_top_k(index, 0, counts, ids, weights, visible)
    assert sum(blocks_scanned) < 0.2 * QUERIES * (len(index.blocks) - 1)


@pytest.mark.parametrize("examples", [0, 3])
def test_index_without_terms_returns_no_matches(tmp_path, examples):
    ids = np.arange(examples)
    visible = np.ones((1, examples), bool)
    index = BlockMaxIndex.build(
        to_sparse_vectors(np.zeros((examples, 2), int)),
        ids,
        ids,
        np.ones((1, 2)),
        visible,
    )
    _, cosines = BlockMaxIndex.mapped(index.write(f"file:{tmp_path}")).search(
        to_sparse_vectors(np.array([[1, 2], [0, 0]])), 4, 0
    )
    assert cosines.shape == (2, 4) and not cosines.any()
