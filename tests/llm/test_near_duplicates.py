import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import crowds, queries
from skyledger.llm.near_duplicates import (
    LSHForestConfig,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    generate_prose,
    read_table_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows


def brute_force(records, shingle_size, threshold_percent):
    shingle_sets = []
    for _, text, *_ in records:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
            }
            if words
            else set()
        )
    components = [{node} for node in range(len(records))]
    for a, b in combinations(range(len(records)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and components[a] is not components[b]
            and 100 * min_size >= threshold_percent * max_size
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                components[a] |= components[b]
                for member in components[a]:
                    components[member] = components[a]
    component_ids = [
        min({records[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (record[0], len(shingles), component_id, record[0] == component_id)
        for record, shingles, component_id in zip(records, shingle_sets, component_ids)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_records():
    """Return shuffled records: a near-threshold cluster, an edit chain, texts sharing only a passage, and exact duplicates."""
    rng = random.Random(1)
    original = generate_prose(rng, 120)
    passage = generate_prose(rng, 70)
    edit_chain = [generate_prose(rng, 100)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = (
        [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(250)]
        + edit_chain
        + [original.upper()] * 40
    )
    texts += [
        f"{passage} {generate_prose(rng, rng.randrange(4, 30))}" for _ in range(150)
    ]
    rng.shuffle(texts)
    return [(100 + i, text) for i, text in enumerate(texts)]


def test_groups_match_brute_force_on_sample_corpus(spark, sample_dir):
    records = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_records(sample_dir, "documents")
    ]
    assert_same_rows(
        rows(queries.near_duplicate_groups(spark, sample_dir)),
        brute_force(records, 3, 85),
    )


def test_groups_match_brute_force_on_dense_clusters(spark, either_size, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    records = make_edge_case_records() + make_near_duplicate_records()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, records))
    )
    assert_same_rows(rows(groups_df), brute_force(records, 5, 80))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    records = [
        (1, " ".join(words)),
        (2, " ".join(words[:85])),
        (3, " ".join(words[16:])),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, records), SimilarityConfig(shingle_words=1, percent=85)
    )
    assert sorted(rows(groups_df, "doc_id", "component_id")) == [(1, 1), (2, 1), (3, 3)]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(random.Random(2), 200)
    expected = [
        (1, text),
        (5, None),
        (6, ""),
        (7, "twice"),
        (8, "one id"),
        (8, "two texts"),
        (None, "no id"),
    ]
    duplicates = [
        (1, text),
        (2, text + " more"),
        (None, text),
        (7, "twice"),
        (9, "TWICE"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, expected + duplicates))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(rows(deduplicated_df, "doc_id", "text"), expected)


def test_candidate_pair_count_is_bounded_for_dense_cluster():
    forest = LSHForestConfig()
    rng = np.random.default_rng(3)
    paths = sorted(
        bytes(6) + bytes((rng.random(24) < 0.1).astype(np.uint8)) for _ in range(3_000)
    )
    batch = pa.record_batch(
        {"node": range(3_000), "n_shingles": [100] * 3_000, "path": paths}
    )
    candidate_pairs = forest.neighbours(batch, SimilarityConfig())
    assert 3_000 < candidate_pairs.num_rows < 3_000 * forest.leaf_size


def connected_component_labels(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[a]:
                components[member] = components[a]
    return list(map(min, components))


def compute_exact_links(spark, shingle_sets):
    table = pa.table(
        {
            "node": range(len(shingle_sets)),
            "component": range(len(shingle_sets)),
            "shingles": list(map(sorted, shingle_sets)),
        }
    )
    return rows(
        crowds.find_cross_component_edges(
            spark.createDataFrame(table), sum(map(len, shingle_sets)), 80
        )
    )


def test_pair_with_shared_passage_is_emitted_once(spark):
    passage = set(range(500))
    assert list(
        map(
            sorted,
            compute_exact_links(spark, [passage | {1_000}, passage | {1_001, 1_002}]),
        )
    ) == [[0, 1]]


def test_exact_search_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_SHINGLES", 1_000)
    rng = random.Random(4)
    phrases = [range(10 * i, 10 * i + rng.randrange(1, 8)) for i in range(24)]
    shingle_sets = [
        set().union(*rng.sample(phrases, rng.randrange(8, 19)), [1_000 + node])
        for node in range(300)
    ]
    pairs = combinations(range(len(shingle_sets)), 2)
    expected = connected_component_labels(
        300,
        (
            (a, b)
            for a, b in pairs
            if 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ),
    )
    assert 50 < len(set(expected)) < 280
    assert (
        connected_component_labels(300, compute_exact_links(spark, shingle_sets))
        == expected
    )


@pytest.mark.parametrize("count", [800, 3_200])
def test_templated_pages_are_shuffled_once_per_tile_not_per_pair(
    spark, monkeypatch, count
):
    """Each of 125 template slots has two variants, so Jaccard similarity is about 0.74 and a few pairs meet the threshold."""
    variants = np.random.default_rng(5).integers(0, 2, (count, 125))
    slot_shingles = (
        1_000 + 6 * np.arange(125)[:, None] + 3 * variants[:, :, None] + np.arange(3)
    )
    shingle_sets = [
        [*range(875), *shingles.ravel().tolist()] for shingles in slot_shingles
    ]
    overlaps = 875 + 3 * (
        variants @ variants.T.astype(float) + (1.0 - variants) @ (1 - variants.T)
    )
    expected = connected_component_labels(
        count, np.argwhere(np.triu(180 * overlaps >= 80 * 2_500, 1)).tolist()
    )

    tile_assignments = []
    assign_tiles = crowds.trips_to_tiles
    monkeypatch.setattr(
        crowds,
        "trips_to_tiles",
        lambda prefixes: tile_assignments.append(assign_tiles(prefixes))
        or tile_assignments[0],
    )
    edges = compute_exact_links(spark, shingle_sets)
    assert (
        connected_component_labels(count, edges) == expected
        and 1 < len(set(expected)) < count
    )
    assert (
        len(edges)
        < tile_assignments[0].count
        <= count * (count * 1_250 // crowds.TILE_SHINGLES + 1)
    )


def test_exact_mode_finds_low_similarity_pairs_missed_by_lsh(spark):
    rng = random.Random(6)
    originals = [generate_prose(rng, 40) for _ in range(60)]
    records = list(
        enumerate(originals + [apply_random_edits(rng, text, 8) for text in originals])
    )
    groups_df = near_duplicate_groups(
        documents(spark, records), SimilarityConfig(3, 30), LSHForestConfig(exact=True)
    )
    assert_same_rows(rows(groups_df), brute_force(records, 3, 30))


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert rows(operator(documents(spark, []))) == []
