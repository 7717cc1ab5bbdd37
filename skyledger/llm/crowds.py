"""An exact set similarity join between components in dense clusters, without materializing candidate pairs.

With shingles ordered from rare to common, two matching sets must share one of the first few shingles of each, its
*prefix* (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins", 2006). Shingles confined to one
component rank as the rarest, so most sets have no prefix shingle that could match another component.

Pages generated from one template are the exception: their similarity is just below the threshold, so no filter
prunes them. These sets are partitioned into *tiles*. Each set is shuffled once to every tile that its prefix
overlaps, where a matrix product computes all intersection sizes. Only the few edges that merge components are emitted.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import make_list_array
from skyledger.llm.words import (
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    count_distinct_keys,
)
from skyledger.network.components import COMPONENT
from skyledger.network.links import NODE, SOURCE, TARGET
from skyledger.operators.ranking import add_row_numbers
from skyledger.workspace import Stored, materialize_with_metrics

# Target number of shingles and maximum number of sets per tile.
TILE_SHINGLES, TILE_SETS = 1 << 19, 512

_COLUMN_BATCH_SIZE = 2048


def find_cross_component_edges(
    sets_df: DataFrame, shingle_count: int, percent: int
) -> DataFrame:
    """Return edges that merge the same components as all pairs with at least ``percent`` Jaccard similarity would.

    ``sets_df`` has the columns ``node``, its current ``component`` and its ``shingles``. ``shingle_count`` is the
    total number of shingles.
    """
    tile_assignments = trips_to_tiles(
        _apply_prefix_filter(sets_df, shingle_count, percent)
    )
    by_tile_pair = sets_df.join(tile_assignments.as_lookup(), NODE).groupBy(
        "first_tile", "second_tile"
    )
    return by_tile_pair.applyInArrow(
        lambda table: _connect_tile_pair(table, percent),
        f"{SOURCE} long, {TARGET} long",
    )


def trips_to_tiles(prefixes: DataFrame) -> Stored:
    """Assign each ``node`` to tile pairs: its own tile with each tile where its prefix overlaps another component.

    Sets are sorted by the most common shingle in their prefix, which keeps similar sets within a few tiles.
    """
    weighted_df = prefixes.withColumn(
        "weight", F.greatest("size", F.lit(TILE_SHINGLES // TILE_SETS))
    )
    sort_keys = [F.element_at("prefix", -1), F.col(COMPONENT), F.col(NODE)]
    postings_df = materialize_with_metrics(
        add_row_numbers(weighted_df, sort_keys, running_sums={"end": "weight"})
        .selectExpr(
            NODE,
            COMPONENT,
            f"(end - weight) div {TILE_SHINGLES} AS tile",
            "explode(prefix) AS shingle",
        )
        .groupBy("shingle", "tile")
        .agg(
            F.collect_list(NODE).alias("nodes"),
            F.min(COMPONENT).alias("low"),
            F.max(COMPONENT).alias("high"),
        )
    ).rows
    other_postings_df = postings_df.selectExpr(
        "shingle", "tile AS other", "low AS other_low", "high AS other_high"
    )
    return materialize_with_metrics(
        postings_df.join(other_postings_df, "shingle")
        .where("least(low, other_low) < greatest(high, other_high)")
        .groupBy("tile", "other")
        .agg(F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes"))
        .select(
            F.least("tile", "other").alias("first_tile"),
            F.greatest("tile", "other").alias("second_tile"),
            F.explode("nodes").alias(NODE),
        )
    )


def _apply_prefix_filter(
    sets_df: DataFrame, shingle_count: int, percent: int
) -> DataFrame:
    """Return each set's ``prefix``, limited to cross-component shingles and sorted from rare to common.

    Sets with no such shingles in their prefix are dropped. Lookups are deduplicated within hash buckets, so even
    a shingle that occurs a million times is looked up only once per bucket.
    """

    def get_distinct_shingles(bucket: pa.Table) -> pa.Table:
        shingles = count_distinct_keys(_flatten_shingles(bucket)[0])[0]
        return pa.table(
            {"pile": pa.repeat(bucket["pile"][0], len(shingles)), "shingle": shingles}
        )

    def extract_prefixes(bucket: pa.Table, doc_freqs: pa.Table) -> pa.Table:
        shingles, offsets = _flatten_shingles(bucket)
        ranked = doc_freqs.sort_by(
            [("holders", "ascending"), ("shingle", "ascending")]
        )["shingle"].to_numpy()
        ranks = pd.Index(ranked).get_indexer(shingles)
        sizes = np.diff(offsets)
        row_ids, ranks = np.divmod(
            np.sort((offsets_to_run_ids(offsets) * len(ranked) + ranks)[ranks >= 0]),
            max(len(ranked), 1),
        )
        shared_counts = np.bincount(row_ids, minlength=len(sizes))
        prefix_lengths = np.maximum(
            shared_counts + 1 - (sizes * percent + 99) // 100, 0
        )
        prefix_shingles = ranked[
            ranks[concat_ranges(sizes_to_offsets(shared_counts)[:-1], prefix_lengths)]
        ]
        columns = {
            NODE: bucket[NODE],
            COMPONENT: bucket[COMPONENT],
            "size": sizes,
            "prefix": make_list_array(
                sizes_to_offsets(prefix_lengths), prefix_shingles
            ),
        }
        return pa.table(columns).filter(prefix_lengths > 0)

    cross_component_shingles = materialize_with_metrics(
        sets_df.select(COMPONENT, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            (F.min(COMPONENT) != F.max(COMPONENT)).alias("crosses"),
        )
        .where("crosses")
        .drop("crosses")
    )
    buckets = sets_df.withColumn(
        "pile", F.pmod(F.xxhash64(NODE), F.lit(shingle_count // TILE_SHINGLES + 1))
    ).groupBy("pile")
    doc_freqs_df = buckets.applyInArrow(
        get_distinct_shingles, "pile long, shingle long"
    ).join(cross_component_shingles.as_lookup(), "shingle")
    schema = f"{NODE} long, {COMPONENT} long, size long, prefix array<long>"
    return buckets.cogroup(doc_freqs_df.groupBy("pile")).applyInArrow(
        extract_prefixes, schema
    )


def _connect_tile_pair(sets: pa.Table, percent: int) -> pa.Table:
    """Find all cross-component matches in a tile pair, and emit an edge from each set to the first set it can reach."""
    (shingles, offsets), nodes, components = (
        _flatten_shingles(sets),
        sets[NODE].to_numpy(),
        sets[COMPONENT].to_numpy(),
    )
    order = np.argsort(shingles)
    sizes = np.diff(offsets)
    shingles = shingles[order]
    row_ids = offsets_to_run_ids(offsets)[order]
    doc_freqs = count_distinct_keys(shingles)[1]
    starts = sizes_to_offsets(doc_freqs)[:-1]
    is_cross_component = np.minimum.reduceat(
        components[row_ids], starts
    ) != np.maximum.reduceat(components[row_ids], starts)
    starts = starts[is_cross_component]
    doc_freqs = doc_freqs[is_cross_component]
    overlaps = np.zeros((len(sets), len(sets)))
    for batch_start in range(0, len(starts), _COLUMN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((len(sets), len(starts[batch])), np.float32)
        incidence[
            row_ids[concat_ranges(starts[batch], doc_freqs[batch])],
            offsets_to_run_ids(sizes_to_offsets(doc_freqs[batch])),
        ] = 1
        overlaps += incidence @ incidence.T
    adjacency = (overlaps * (100 + percent) >= (sizes[:, None] + sizes) * percent) & (
        components[:, None] != components
    )

    roots = np.arange(len(sets))
    while (
        (next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = next_roots[next_roots]
    return pa.table({SOURCE: nodes, TARGET: nodes[roots]}).filter(nodes != nodes[roots])


def _flatten_shingles(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles of all sets as one flat array, along with each set's offsets."""
    return pc.list_flatten(sets["shingles"]).to_numpy(), sizes_to_offsets(
        pc.list_value_length(sets["shingles"]).to_numpy()
    )
