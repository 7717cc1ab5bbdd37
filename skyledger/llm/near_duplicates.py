"""Near-duplicate detection using MinHash signatures and an LSH forest.

The forest (Bawa, Condie and Ganesan, "LSH Forest", 2005) sorts the signatures once per *tree*, each time
starting at a different offset. Similar sets share long prefixes, so they sort next to each other. Rows that
share a short prefix form a bucket, called a *region*. In a sparse region, every pair of rows is a candidate.
In a dense region, the prefix is extended until few rows share it, which bounds the candidates per row. Sets
in dense regions also go through the exact similarity search in :mod:`skyledger.llm.crowds`, which recovers
any edges missed because of the longer prefixes.

Every edge is verified against the full shingle sets. Only connected components are needed, so candidates are
verified in rounds, skipping pairs that are already connected: a million near-duplicates take about a million
comparisons.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    as_bytes,
    make_list_array,
    apply_text_udf,
    make_struct_array,
    temp_column_name,
)
from skyledger.llm.crowds import find_cross_component_edges
from skyledger.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    sizes_to_offsets,
    offsets_to_run_ids,
    mix64,
    hash_shingles,
    count_distinct_keys,
)
from skyledger.network.components import COMPONENT, connected_components
from skyledger.network.links import NODE, SOURCE, TARGET
from skyledger.workspace import (
    Stored,
    checkpoint,
    materialize_to_parquet,
    materialize_with_metrics,
)

_SHINGLE_BATCH_SIZE = 2048
_SCREENING_STD_ERRORS = 3.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``shingle_words``) and minimum Jaccard similarity (``percent``) for two texts to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has a word at least, and the percentage lies above 0 and up to 100."
            )

    def sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.of([text.lower() for text in texts])
        hashes, offsets = hash_shingles(
            words.hashes(), words.bounds, self.shingle_words
        )
        return [
            count_distinct_keys(hashes[start:stop])[0]
            for start, stop in zip(offsets, offsets[1:])
        ]

    def suffices(
        self, overlap: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold for two sets, given their intersection size and the sum of their sizes."""
        return overlap * (100 + self.percent) >= total_size * self.percent


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest settings: number of trees, region prefix length, full path length and maximum rows per leaf.

    A pair with similarity ``s`` shares no region with probability ``(1 - s**region_depth)**trees``. With the
    defaults, that is under one in 10,000 at 0.8, about one in a million at 0.85, and drops quickly above that.
    Use a smaller ``region_depth`` for lower thresholds. If ``exact`` is set, all sets go through the exact search
    used for dense regions, which has no false negatives at any threshold but shuffles every shingle.
    """

    trees: int = 24
    region_depth: int = 5
    depth: int = 29
    leaf_size: int = 8
    exact: bool = False

    def __post_init__(self) -> None:
        if not (
            0 < self.region_depth < self.depth <= self.trees * self.region_depth
            and self.trees <= 256
        ):
            raise ValueError(
                "A path is longer than a region's prefix and fits the signature; trees are at most 256."
            )

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> list[bytes]:
        """Compute each set's MinHash signature, keeping one byte for each of ``trees * region_depth`` hashes."""
        seeds = (
            np.arange(1, self.trees * self.region_depth + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        multipliers = mix64(seeds).astype(np.uint32)[:, None] | 1
        min_hashes = np.full(
            (len(shingle_sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashed = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(row, hashed.min(axis=1), out=row)
        return [
            row.tobytes()
            for row in mix64(min_hashes.astype(np.uint64)).astype(np.uint8)
        ]

    def paths(self, signature: Column) -> Column:
        """Explode a signature into one path per tree: the tree id, then ``depth`` bytes from that tree's offset."""
        doubled = F.concat(signature, signature)
        parts = [
            (bytes([tree]), doubled.substr(tree * self.region_depth + 1, self.depth))
            for tree in range(self.trees)
        ]
        return F.explode(
            F.array(*(F.concat(F.lit(tree_id), labels) for tree_id, labels in parts))
        )

    def neighbours(
        self, batch: pa.RecordBatch, similarity: SimilarityConfig
    ) -> pa.RecordBatch:
        """Generate candidate edges from a sorted batch, marking rows in dense regions with a self-loop.

        Each row is also paired with the median row of its region, which is the most representative one; the
        ``support`` of that edge is the region size.
        """
        paths = np.frombuffer(b"".join(batch["path"].to_pylist()), np.uint8).reshape(
            -1, self.depth + 1
        )
        nodes = batch[NODE].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        rows = np.arange(len(paths))
        adjacent_lcp = (
            np.cumprod(paths[1:] == paths[:-1], axis=1, dtype=np.int8).sum(axis=1) - 1
        )
        lcp_by_gap = [adjacent_lcp]
        for gap in range(1, self.leaf_size):
            lcp_by_gap.append(np.minimum(lcp_by_gap[-1][:-1], adjacent_lcp[gap:]))

        # A row's leaf is one level below its longest common prefix (LCP) across more than leaf_size rows.
        leaf_depth = np.full(len(rows), self.region_depth)
        for shift in range(self.leaf_size + 1):
            window = leaf_depth[shift : shift + len(lcp_by_gap[-1])]
            np.maximum(window, lcp_by_gap[-1] + 1, out=window)
        starts = [np.flatnonzero(adjacent_lcp >= self.region_depth)]
        starts += [
            np.flatnonzero(lcp >= leaf_depth[: len(lcp)]) for lcp in lcp_by_gap[1:-1]
        ]

        offsets = np.concatenate(
            [[0], np.flatnonzero(adjacent_lcp < self.region_depth) + 1, [len(rows)]]
        )
        region = offsets_to_run_ids(offsets)
        region_size = np.diff(offsets)[region]
        median_row = ((offsets[:-1] + offsets[1:]) // 2)[region]
        left = np.concatenate([rows, *starts])
        right = np.concatenate(
            [median_row, *(start + gap for gap, start in enumerate(starts, 1))]
        )
        support = np.pad(region_size, (0, len(left) - len(rows)))
        selected = np.flatnonzero(left != right)
        selected = selected[
            self._plausible(paths, sizes, left[selected], right[selected], similarity)
        ]

        # The first and last regions may continue in another batch, so their size is unknown. Treat them as dense.
        dense_nodes = nodes[
            (region_size > self.leaf_size)
            | (region == 0)
            | (region == region[-1])
            | self.exact
        ]
        edges = {
            SOURCE: nodes[left[selected]],
            TARGET: nodes[right[selected]],
            "support": support[selected],
        }
        self_loops = {
            SOURCE: dense_nodes,
            TARGET: dense_nodes,
            "support": np.zeros_like(dense_nodes),
        }
        return pa.record_batch(
            {name: np.concatenate([edges[name], self_loops[name]]) for name in edges}
        )

    def _plausible(
        self,
        paths: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        similarity: SimilarityConfig,
    ) -> np.ndarray:
        """Return a mask of pairs whose set sizes and path suffixes are consistent with the similarity threshold."""
        suffixes = paths[:, self.region_depth + 1 :]
        threshold = similarity.percent / 100
        min_matches = suffixes.shape[1] * threshold - _SCREENING_STD_ERRORS * math.sqrt(
            suffixes.shape[1] * threshold * (1 - threshold)
        )
        sizes_compatible = similarity.suffices(
            np.minimum(sizes[left], sizes[right]), sizes[left] + sizes[right]
        )
        return sizes_compatible & (
            (suffixes[left] == suffixes[right]).sum(axis=1) >= math.floor(min_matches)
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether the row has that id).

    ASCII letters are lowercased and texts are split on ASCII whitespace. A text shorter than the shingle size
    forms a single shingle. Null and blank texts have no shingles and match nothing. Text length is unlimited.
    Rows with the same id are each compared by their own text, and ``component_id`` is null only if the group has
    no non-null id. Empty input produces empty output.
    """
    rows = _with_representatives(docs, similarity, forest)
    groups = rows.select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Keep one row with the smallest id per :func:`near_duplicate_groups` group, preserving the input columns."""
    key_col = temp_column_name()
    is_representative_col = temp_column_name()
    duplicate_keys = checkpoint(
        _with_representatives(docs, similarity, forest)
        .groupBy(
            F.col("member").alias(key_col),
            (F.col("member") == F.col("leader")).alias(is_representative_col),
        )
        .count()
        .filter(~F.col(is_representative_col) | (F.col("count") > 1))
        .drop("count")
    )
    flagged = docs.withColumn(key_col, _member_key()).join(
        duplicate_keys.as_lookup(), key_col, "left"
    )
    deduplicated = flagged.filter(F.col(is_representative_col)).dropDuplicates(
        [key_col]
    )
    return (
        flagged.filter(F.isnull(is_representative_col))
        .unionAll(deduplicated)
        .drop(key_col, is_representative_col)
    )


def _member_key() -> Column:
    """Build the key that identifies a row. The smallest key in a group is its representative."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("content"),
    )


def _with_representatives(
    docs: DataFrame, similarity: SimilarityConfig, forest: LSHForestConfig
) -> DataFrame:
    """Return each row's ``member`` key and its group's smallest key. Identical shingle sets share one graph node."""

    def compute_sketches(texts: list[bytes]) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        return make_struct_array(
            digest=[
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            n_shingles=[len(shingles) for shingles in shingle_sets],
            signature=forest.signatures(shingle_sets),
        )

    sketch = apply_text_udf(
        lambda: compute_sketches,
        "digest binary, n_shingles long, signature binary",
        as_bytes(),
    )
    rows = materialize_with_metrics(
        docs.select(_member_key().alias("member"), sketch.alias("sketch")).select(
            "member", "sketch.*"
        )
    )
    nodes = materialize_with_metrics(
        rows.parts.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("member").alias("member"), F.count("*").alias("copies"))
        .withColumn(NODE, F.monotonically_increasing_id())
    )
    labels = _find_components(docs, nodes, similarity, forest)
    duplicates = _join_component_labels(nodes.parts, labels, NODE, COMPONENT).filter(
        (F.col("copies") > 1) | F.col("linked")
    )
    representatives = materialize_with_metrics(
        duplicates.groupBy(COMPONENT).agg(F.min("member").alias("leader"))
    )
    assignments = materialize_with_metrics(
        duplicates.join(representatives.as_lookup(), COMPONENT).select(
            "digest", "leader"
        )
    )
    return rows.parts.join(assignments.as_lookup(), "digest", "left").select(
        "member",
        "member.doc_id",
        "n_shingles",
        F.coalesce("leader", "member").alias("leader"),
    )


def _find_components(
    docs: DataFrame,
    nodes: Stored,
    similarity: SimilarityConfig,
    forest: LSHForestConfig,
) -> Stored:
    """Return the connected component of every node that has at least one edge."""

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            forest.neighbours(batch, similarity) for batch in batches if batch.num_rows
        )

    lsh_edges = materialize_with_metrics(
        nodes.parts.select(
            NODE, "n_shingles", forest.paths(F.col("signature")).alias("path")
        )
        .repartitionByRange("path", NODE)
        .sortWithinPartitions("path", NODE)
        .mapInArrow(generate_candidates, f"{SOURCE} long, {TARGET} long, support long")
        .groupBy(SOURCE, TARGET)
        .agg(F.max("support").alias("support"))
    ).rows
    shingle_sets = _get_shingle_sets(docs, nodes, lsh_edges, similarity)
    is_self_loop = F.col(SOURCE) == F.col(TARGET)
    candidates = lsh_edges.filter(~is_self_loop)
    dense_nodes = lsh_edges.filter(is_self_loop).select(F.col(SOURCE).alias(NODE))
    top_candidates = candidates.groupBy(SOURCE).agg(
        F.max(F.struct("support", TARGET))[TARGET].alias(TARGET)
    )

    labels = checkpoint(
        docs.sparkSession.createDataFrame([], f"{NODE} long, {COMPONENT} long")
    )
    labels = _verify_and_merge(labels, top_candidates, shingle_sets, similarity)
    labels = _verify_and_merge(
        labels, _filter_cross_component(candidates, labels), shingle_sets, similarity
    )
    sizes = nodes.rows.join(dense_nodes, NODE, "semi").select(NODE, "n_shingles")
    stored_sizes = checkpoint(sizes, shingles=F.coalesce(F.sum("n_shingles"), F.lit(0)))
    dense_sets = _join_component_labels(
        shingle_sets.join(stored_sizes.as_lookup(), NODE, "semi"),
        labels,
        NODE,
        COMPONENT,
    ).drop("linked")
    return _merge_components(
        labels,
        find_cross_component_edges(
            dense_sets, stored_sizes.metrics["shingles"], similarity.percent
        ),
    )


def _get_shingle_sets(
    docs: DataFrame, nodes: Stored, edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for each node that appears in ``edges``, using one text per node."""

    def compute_shingles(texts: list[bytes]) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        return make_list_array(
            sizes_to_offsets([len(shingles) for shingles in shingle_sets]),
            np.concatenate(shingle_sets).view(np.int64),
        )

    endpoints = edges.select(F.explode(F.array(SOURCE, TARGET)).alias(NODE))
    node_keys = materialize_with_metrics(
        nodes.rows.join(endpoints, NODE, "semi").select(NODE, "member")
    )
    texts = (
        docs.select(_member_key().alias("member"), "text")
        .join(node_keys.as_lookup(), "member")
        .dropDuplicates([NODE])
    )
    return materialize_to_parquet(
        texts.select(
            NODE,
            apply_text_udf(lambda: compute_shingles, "array<long>", as_bytes()).alias(
                "shingles"
            ),
        )
    )


def _size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def _join_component_labels(
    df: DataFrame, labels: Stored, node_col: str, output_col: str
) -> DataFrame:
    """Add the component of ``node_col`` as ``output_col``, and a ``linked`` flag for nodes that have an edge."""
    lookup = labels.as_lookup(
        labels.rows.select(
            F.col(NODE).alias(node_col), F.col(COMPONENT).alias(output_col)
        )
    )
    return df.join(lookup, node_col, "left").withColumns(
        {
            "linked": F.isnotnull(output_col),
            output_col: F.coalesce(output_col, node_col),
        }
    )


def _filter_cross_component(candidates: DataFrame, labels: Stored) -> DataFrame:
    """Keep the candidate edges whose endpoints are in different components."""
    return _join_component_labels(
        _join_component_labels(candidates, labels, SOURCE, "one"),
        labels,
        TARGET,
        "other",
    ).filter("one != other")


def _verify_and_merge(
    labels: Stored,
    candidates: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> Stored:
    """Verify cross-component ``candidates`` by exact Jaccard similarity and merge the components that match."""
    endpoints = F.least(SOURCE, TARGET).alias(SOURCE), F.greatest(SOURCE, TARGET).alias(
        TARGET
    )
    pairs = materialize_with_metrics(candidates.select(*endpoints).distinct())
    if not pairs.count:
        return labels
    # Group the sets by pair so that high-degree nodes do not skew the comparisons.
    pairs_by_node = pairs.as_lookup(
        pairs.rows.withColumn(NODE, F.explode(F.array(SOURCE, TARGET))), growth=3
    )
    paired_sets = (
        shingle_sets.join(pairs_by_node, NODE)
        .groupBy(SOURCE, TARGET)
        .agg(F.collect_list("shingles").alias("two"))
    )
    left, right = F.col("two")[0], F.col("two")[1]
    is_match = similarity.suffices(
        _size(F.array_intersect(left, right)), _size(left) + _size(right)
    )
    return _merge_components(labels, paired_sets.filter(is_match).drop("two"))


def _merge_components(labels: Stored, verified_edges: DataFrame) -> Stored:
    """Update the component labels with additional verified edges."""
    edges = materialize_with_metrics(verified_edges)
    if not edges.count:
        return labels
    return materialize_with_metrics(
        connected_components(edges.rows.union(labels.rows.select(NODE, COMPONENT)))
    )
