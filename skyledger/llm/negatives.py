"""Hard negative mining for contrastive training: find rows of other labels that score nearly as high as a positive.

Rows that score too close to the positive are often false negatives, and rows far below it give no training signal.
Negatives are therefore selected from a score range relative to each positive. The searches for positives and
negatives are both exact and share the same cover trees, which are built once.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.cover_tree import CoverTree, RangeQueries, Rows
from skyledger.llm.vectors import TopKCandidates, is_complete, matrix
from skyledger.workspace import Stored, materialize_with_metrics

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class TilingConfig:
    """Target rows per tree, and vector components per task on each side (queries and trees)."""

    tree_rows: int = 8_192
    task_components: int = 1 << 22


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return training triplets: anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` must have ``vec_id``, an integer ``embedding`` and an integer ``label``. Rows are ranked by their
    inner product with the anchor, descending, with ties broken by the smaller id. An anchor's positives are the
    top-ranked other rows with the same label. Each positive's negatives are the top-ranked rows with a different
    label that score within the inclusive ``percent`` range of its score. A positive scoring below zero has none.

    Rows with a null id, label, vector or vector component are ignored. Shorter vectors are zero-padded.
    Duplicate rows are separate anchors and count as each other's positives. The result is empty if there are
    no anchors. An error is raised if a score in the result overflows 64 bits.
    """
    if min(positives, negatives) < 1 or not 0 <= percent[0] < percent[1] <= 100:
        raise ValueError(
            "At least one positive and one negative are needed, and a window within 0 to 100 percent."
        )
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<long>"),
        F.col("label").cast("long"),
        is_anchor.alias("is_anchor"),
    )
    valid_rows = rows.filter(is_complete("embedding")).dropna(
        subset=["vec_id", "label"]
    )
    indexed_rows = valid_rows.withColumn("row", F.monotonically_increasing_id())
    stored = materialize_with_metrics(
        indexed_rows, anchors=F.count_if("is_anchor"), width=F.max(F.size("embedding"))
    )
    forest = _CoverTreeForest(stored, tiling)

    anchors = stored.parts.filter("is_anchor").drop("is_anchor")
    positive_queries = anchors.withColumns(
        {"query": F.col("row"), "low": F.lit(_LOWEST), "high": F.lit(_HIGHEST)}
    )
    top_positives = forest.best(
        positive_queries, stored.metrics["anchors"], positives, same_label=True
    )
    pairs = top_positives.selectExpr(
        "query AS row", "found_id AS positive_id", "score AS positive_score"
    )
    negative_queries = materialize_with_metrics(
        pairs.filter("positive_score >= 0")
        .join(anchors, "row")
        .selectExpr(
            "*",
            f"(CAST(positive_score AS decimal(20)) * {percent[0]} + 99) div 100 AS low",
            f"(CAST(positive_score AS decimal(20)) * {percent[1]}) div 100 AS high",
            "monotonically_increasing_id() AS query",
        )
    )
    query_metadata = negative_queries.rows.selectExpr(
        "query", "vec_id AS anchor_id", "positive_id", "positive_score"
    )
    top_negatives = forest.best(
        negative_queries.parts, negative_queries.count, negatives, same_label=False
    )
    return top_negatives.join(
        negative_queries.as_lookup(query_metadata), "query"
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _CoverTreeForest:
    """Cover trees over all rows, hash-partitioned by row id so that repeated vectors or labels cause no skew."""

    def __init__(self, rows: Stored, tiling: TilingConfig):
        self._width = dim = max(rows.metrics["width"] or 0, 1)
        self._task_rows = max(tiling.task_components // dim, 1)
        self._tree_rows = min(tiling.tree_rows, self._task_rows)
        self._count = max(math.ceil(rows.count / self._tree_rows), 1)

        def build_tree(table: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "tree": table["tree"][:1],
                    "nodes": [CoverTree.of(_table_to_rows(table, dim)).to_bytes()],
                }
            )

        partitioned = rows.parts.withColumn(
            "tree", _hash_bucket("row", self._count)
        ).repartitionById(self._count, "tree")
        self._trees = materialize_with_metrics(
            partitioned.groupBy("tree").applyInArrow(
                build_tree, "tree int, nodes binary"
            )
        ).parts

    def best(
        self, queries: DataFrame, num_queries: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` rows within each query's score range: query, rank, found_id and score.

        Each task searches a group of trees for a block of queries, so results from one tree prune the next.
        Tree groups and query blocks are about the same size, which minimises vector replication.
        """
        dim = self._width
        num_blocks = max(math.ceil(num_queries / self._task_rows), 1)
        num_groups = math.ceil(
            self._count / max(num_queries // num_blocks // self._tree_rows, 1)
        )

        def search_tile(query_block: pa.Table, tree_group: pa.Table) -> pa.Table:
            bounds = (query_block[name].to_numpy() for name in ("low", "high"))
            batch = RangeQueries(
                *vars(_table_to_rows(query_block, dim)).values(), *bounds, same_label
            )
            top_k = TopKCandidates(len(query_block), k)
            for serialized_tree in tree_group["nodes"]:
                CoverTree.from_bytes(serialized_tree.as_py()).search(batch, top_k)
            query_idx, ids, scores = top_k.entries()
            return pa.table(
                {
                    "query": query_block["query"].to_numpy()[query_idx],
                    "found_id": ids,
                    "score": scores,
                }
            )

        def replicate_to_tiles(
            df: DataFrame, first_tile: Column, copies: int, step: int
        ) -> DataFrame:
            tiles = F.explode(
                F.sequence(first_tile, first_tile + (copies - 1) * step, F.lit(step))
            )
            return df.withColumn("tile", tiles).repartitionById(
                num_blocks * num_groups, "tile"
            )

        query_tiles = replicate_to_tiles(
            queries, _hash_bucket("query", num_blocks) * num_groups, num_groups, 1
        ).groupBy("tile")
        tree_tiles = replicate_to_tiles(
            self._trees, F.col("tree") % num_groups, num_blocks, num_groups
        ).groupBy("tile")
        candidates = query_tiles.cogroup(tree_tiles).applyInArrow(
            search_tile, "query long, found_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "found_id")
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _hash_bucket(key_col: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(num_buckets)).cast("int")


def _table_to_rows(table: pa.Table, dim: int) -> Rows:
    columns = (table[name].to_numpy() for name in ("row", "vec_id", "label"))
    return Rows(matrix(table["embedding"].combine_chunks(), dim), *columns)
