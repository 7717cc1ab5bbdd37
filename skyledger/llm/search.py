"""Exact top-k search over integer vectors, pruned by segment statistics.

When two vectors are split into segments of length ``l``, their squared distance is at least ``l`` times the
summed squared differences of the segments' means and standard deviations (Hwang, Han and Ahn, "A Fast Nearest
Neighbor Search Algorithm by Nonlinear Embedding", 2012). As the norms are known, this also gives an upper
bound on their inner product. Long segments give a cheap, loose bound and short ones a tight one; only the
pairs that pass every resolution are scored exactly. The coarsest bound uses only the norms and determines
which candidate blocks a query is sent to.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.vectors import (
    NO_SCORE,
    TopKCandidates,
    select_exact_dtype,
    is_complete,
    matrix,
)
from skyledger.workspace import (
    checkpoint,
    materialize_to_parquet,
    materialize_with_metrics,
)

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"
SEGMENT_LENGTHS = (32, 8, 2)

_QUERIES_AT_ONCE = 128
_CANDIDATES_AT_ONCE = 1024
_CELLS_AT_ONCE = 1 << 17
_ROUNDING_TOLERANCE = 1e-9

# Norms are binned in steps of about 4%. With 64-bit components, any table has at most about 1,300 bins.
_BINS_PER_DOUBLING = 16

# A resolution that prunes nothing in a full batch of candidates is skipped for this many subsequent batches.
_MAX_IDLE_RUNS = 3


def top_k(
    vectors_df: DataFrame,
    is_query: Column,
    k: int,
    metric: str = INNER_PRODUCT,
    query_block: int = 2_048,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return the ``k`` highest-scoring other rows for each ``is_query`` row, as query_id, rank, vec_id and score.

    ``embedding`` holds integers; see ``vectors.quantise``. The score is the inner product or, for
    ``EUCLIDEAN``, the negative squared distance. Ties are broken by the smaller ``vec_id``, and a query with fewer
    than ``k`` candidates returns all of them. Rows with a null id, vector or component are ignored.
    Shorter vectors are zero-padded. Duplicate rows are separate queries and candidates for each other.
    A table without queries returns no rows. Vectors may have any norm; an error is raised only if a top score
    itself overflows 64 bits.

    Candidates are partitioned into blocks by norm. A query first searches its most promising block, then uses the
    resulting score threshold to search the blocks whose norms can reach it. Rows with equal norms are distributed
    by a hash of the row number, as are the queries sent to a block. Task size therefore does not grow with the
    table, even when many vectors are identical.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(
            f"The metric must be {INNER_PRODUCT} or {EUCLIDEAN}, and k at least 1."
        )
    rows = vectors_df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<long>"),
        is_query.alias("is_query"),
    )
    valid_df = rows.filter(F.isnotnull("vec_id") & is_complete("embedding"))
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    numbered_df = valid_df.withColumns(
        {"row": F.monotonically_increasing_id(), "norm": F.sqrt(squared_norm)}
    )
    materialized_df = materialize_with_metrics(numbered_df).rows
    blocks = NormBlocks(materialized_df, candidate_block)
    candidates = materialized_df.withColumn("block", blocks.of_row())
    queries = candidates.filter("is_query").withColumn(
        "floor", F.lit(None).cast("long")
    )
    if metric == INNER_PRODUCT:
        # Start with the last block. A plain literal as the join key would cause a nested loop join.
        queries = queries.withColumn(
            "block", F.greatest("block", F.lit(blocks.count - 1))
        )

    matches_df = search_blocks(queries, candidates, k, metric, query_block)
    if blocks.count > 1:
        matches_df = materialize_to_parquet(matches_df)
        min_scores_df = matches_df.groupBy(F.col("query_row").alias("row")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        second_pass_df = (
            queries.select(
                "row", "vec_id", "embedding", "norm", F.col("block").alias("met")
            )
            .join(min_scores_df, "row", "left")
            .withColumn(
                "block", F.explode(blocks.between(*_candidate_norm_bounds(metric)))
            )
            .filter("block != met")
        )
        matches_df = matches_df.unionByName(
            search_blocks(second_pass_df, candidates, k, metric, query_block)
        )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class NormBlocks:
    """Range-partitions rows by ascending ``norm`` into ``count`` blocks of roughly equal size."""

    def __init__(self, rows: DataFrame, max_rows: int):
        bin_counts = dict(rows.groupBy(self._grade(F.col("norm"))).count().collect())
        self._below = [
            0,
            *accumulate(
                bin_counts.get(norm_bin, 0)
                for norm_bin in range(max(bin_counts, default=0) + 1)
            ),
        ]
        self.count = max(1, math.ceil(self._below[-1] / max_rows))
        self._size = max(1, math.ceil(self._below[-1] / self.count))

    def of_row(self) -> Column:
        """Return a row's block index, based on its ``norm`` and ``row`` number."""
        norm_bin = self._grade(F.col("norm"))
        start = self._rows_below(norm_bin)
        stop = self._rows_below(norm_bin + 1)
        return self._block_at(start + F.pmod(F.xxhash64("row"), stop - start))

    def between(self, min_norm: Column, max_norm: Column) -> Column:
        """Return the blocks that may contain a norm in the given range."""
        start = self._rows_below(self._grade(min_norm))
        stop = self._rows_below(self._grade(max_norm) + 1)
        return F.when(
            start < stop, F.sequence(self._block_at(start), self._block_at(stop - 1))
        )

    @staticmethod
    def _grade(norm: Column) -> Column:
        return F.floor(_BINS_PER_DOUBLING * F.log2(F.greatest(norm, F.lit(1.0)))).cast(
            "int"
        )

    def _rows_below(self, norm_bin: Column) -> Column:
        return F.lit(np.array(self._below, np.int64))[
            F.least(norm_bin, F.lit(len(self._below) - 1))
        ]

    def _block_at(self, position: Column) -> Column:
        return F.floor(position / self._size).cast("int")


def _candidate_norm_bounds(metric: str) -> tuple[Column, Column]:
    """Return the min and max norm at which a candidate can reach a query's ``floor``. A null floor allows any norm."""
    norm = F.col("norm")
    min_score = F.coalesce(F.col("floor").cast("double"), F.lit(-1e200))
    low = 1 - _ROUNDING_TOLERANCE
    high = 1 + _ROUNDING_TOLERANCE
    if metric == INNER_PRODUCT:
        return low * min_score / F.greatest(norm, F.lit(1.0)), F.lit(1e100)
    return low * norm - high * F.sqrt(-min_score), high * (norm + F.sqrt(-min_score))


def search_blocks(
    queries: DataFrame, candidates: DataFrame, k: int, metric: str, query_block: int
) -> DataFrame:
    """Return each query's top candidates in its ``block``, excluding those that score below its ``floor``.

    A block is replicated once per tile of about ``query_block`` queries, so blocks without queries are not shuffled.
    """
    tile_counts = queries.groupBy("block").agg(
        F.ceil(F.count("*") / query_block).alias("tiles")
    )
    tile_counts = checkpoint(tile_counts, all_tiles=F.sum("tiles"))
    common_cols = ["block", "row", "vec_id", "embedding"]
    tiled_queries = queries.join(tile_counts.as_lookup(), "block").select(
        *common_cols,
        "floor",
        F.lit(True).alias("asks"),
        F.pmod(F.xxhash64("row", "block"), "tiles").alias("tile"),
    )
    tiled_candidates = candidates.join(tile_counts.as_lookup(), "block").select(
        *common_cols,
        F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
    )

    def search(table: pa.Table) -> pa.Table:
        return search_tile(table, k, CandidatePruner(metric))

    return (
        tiled_queries.unionByName(tiled_candidates, allowMissingColumns=True)
        .repartition(tile_counts.metrics["all_tiles"] or 1, "block", "tile")
        .groupBy("block", "tile")
        .applyInArrow(search, "query_row long, query_id long, vec_id long, score long")
    )


class VectorBlock:
    """Vectors with their squared norms and their segment statistics at each resolution."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.norms = np.einsum("ij,ij->i", values, values, dtype=np.float64)
        self.statistics = []
        for length in SEGMENT_LENGTHS:
            segments = values.reshape(len(values), values.shape[1] // length, length)
            self.statistics.append(
                math.sqrt(length)
                * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            )


class CandidatePruner:
    """Prunes pairs coarse to fine, counting the evaluated (``met``) and ``pruned`` pairs at each resolution."""

    def __init__(self, metric: str):
        self.metric = metric
        self.met, self.pruned, self._idle = np.zeros(
            (3, len(SEGMENT_LENGTHS)), np.int64
        )

    def survivors(
        self,
        queries: VectorBlock,
        query_idx: np.ndarray,
        candidates: VectorBlock,
        candidate_idx: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the pairs whose score upper bound reaches ``thresholds``."""
        mask = np.ones((len(query_idx), len(candidate_idx)), bool)
        is_full_batch = len(candidate_idx) == _CANDIDATES_AT_ONCE
        for level, (query_stats, candidate_stats) in enumerate(
            zip(queries.statistics, candidates.statistics)
        ):
            if self._idle[level]:
                self._idle[level] -= 1
                continue
            norm_sums = queries.norms[query_idx, None] + candidates.norms[candidate_idx]
            min_distance = (
                norm_sums * (1 - _ROUNDING_TOLERANCE)
                - 2 * query_stats[query_idx] @ candidate_stats[candidate_idx].T
            )
            max_score = (
                -min_distance
                if self.metric == EUCLIDEAN
                else (norm_sums - min_distance) / 2
            )
            num_evaluated = np.count_nonzero(mask)
            mask &= max_score >= thresholds[:, None]
            num_pruned = num_evaluated - np.count_nonzero(mask)
            self.met[level] += num_evaluated
            self.pruned[level] += num_pruned
            if num_pruned:
                rows, columns = mask.any(axis=1), mask.any(axis=0)
                query_idx = query_idx[rows]
                thresholds = thresholds[rows]
                candidate_idx = candidate_idx[columns]
                mask = mask[rows][:, columns]
            elif num_evaluated and is_full_batch:
                self._idle[level] = _MAX_IDLE_RUNS
        rows, columns = np.nonzero(mask)
        return query_idx[rows], candidate_idx[columns]


def search_tile(table: pa.Table, k: int, pruner: CandidatePruner) -> pa.Table:
    """Return the top candidates for each query in one tile, excluding those that score below its ``floor``.

    Candidates are scanned in descending norm order. This raises the inner product threshold early, and a query
    terminates as soon as the norms alone rule out the remaining candidates.
    """
    max_length = pc.max(pc.list_value_length(table["embedding"])).as_py()
    width = SEGMENT_LENGTHS[0] * max(1, math.ceil(max_length / SEGMENT_LENGTHS[0]))
    values = matrix(table["embedding"].combine_chunks(), width)
    is_query, ids, rows = (table[name].to_numpy() for name in ("asks", "vec_id", "row"))
    order = np.argsort(-np.einsum("ij,ij->i", values, values, dtype=np.float64))
    query_pos = np.flatnonzero(is_query)
    candidate_pos = order[~is_query[order]]
    queries = VectorBlock(values[query_pos])
    candidates = VectorBlock(values[candidate_pos])
    top_candidates = TopKCandidates(len(query_pos), k)
    min_scores = table["floor"].fill_null(NO_SCORE).to_numpy()[query_pos]
    metric = pruner.metric

    def get_thresholds(query: np.ndarray) -> np.ndarray:
        score = np.maximum(top_candidates.to_beat(query), min_scores[query])
        return np.where(score == NO_SCORE, -np.inf, score)

    for query_start in range(0, len(query_pos), _QUERIES_AT_ONCE):
        active_queries = np.arange(
            query_start, min(query_start + _QUERIES_AT_ONCE, len(query_pos))
        )
        start = 0
        while start < len(candidate_pos) and len(active_queries):
            # Keep the first batches small, because there may be no threshold to prune against yet.
            stop = min(
                start + min(start + k + 1, _CANDIDATES_AT_ONCE), len(candidate_pos)
            )
            query, candidate = pruner.survivors(
                queries,
                active_queries,
                candidates,
                np.arange(start, stop),
                get_thresholds(active_queries),
            )
            is_other_row = rows[query_pos[query]] != rows[candidate_pos[candidate]]
            query, candidate = query[is_other_row], candidate[is_other_row]
            scores = _exact_scores(queries, query, candidates, candidate, metric)
            is_eligible = (scores >= min_scores[query]) | (
                min_scores[query] == NO_SCORE
            )
            top_candidates.offer(
                query[is_eligible],
                ids[candidate_pos[candidate[is_eligible]]],
                scores[is_eligible],
            )
            if metric == INNER_PRODUCT:
                upper_bound = np.sqrt(
                    queries.norms[active_queries] * candidates.norms[stop - 1]
                ) * (1 + _ROUNDING_TOLERANCE)
                active_queries = active_queries[
                    upper_bound >= get_thresholds(active_queries)
                ]
            start = stop

    query, match_ids, scores = top_candidates.entries()
    return pa.table(
        {
            "query_row": rows[query_pos[query]],
            "query_id": ids[query_pos[query]],
            "vec_id": match_ids,
            "score": scores,
        }
    )


def _exact_scores(
    queries: VectorBlock,
    query: np.ndarray,
    candidates: VectorBlock,
    candidate: np.ndarray,
    metric: str,
) -> np.ndarray:
    max_magnitude = 2 * (queries.norms[query] + candidates.norms[candidate]).max(
        initial=0
    )
    scores = np.empty(
        len(query), object if select_exact_dtype(max_magnitude) is object else np.int64
    )
    batch_size = max(1, _CELLS_AT_ONCE // queries.values.shape[1])
    for start in range(0, len(query), batch_size):
        batch = slice(start, start + batch_size)
        left = queries.values[query[batch]].astype(scores.dtype, copy=False)
        right = candidates.values[candidate[batch]]
        scores[batch] = np.einsum(
            "ij,ij->i",
            *((left - right, right - left) if metric == EUCLIDEAN else (left, right)),
        )
    return scores
