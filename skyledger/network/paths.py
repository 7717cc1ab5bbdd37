"""Shortest-path metrics for airports: reachability and betweenness centrality.

Both need a breadth-first search from every airport. Searches run in batches, and each batch advances with
one join per *hop*. A finished batch is aggregated to one row per airport, so the state grows with the
number of airports rather than airport pairs. Results are exact, with no limit on distance.

The state is partitioned by search, so hops need no shuffle as long as the links can be broadcast.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.network.links import (
    NODE,
    SOURCE,
    TARGET,
    WEIGHT,
    symmetrize_links,
    build_directed_links,
)
from skyledger.operators.ranking import add_row_numbers
from skyledger.schema import AIRPORT, POSITION, TOTAL_FLIGHTS, YEAR
from skyledger.workspace import Stored, checkpoint, materialize_with_metrics

SEARCH_BATCH_SIZE = 2_048

_WORD_BITS = 64

# Number of hops that one Spark job runs before its result is materialized.
_HOPS_PER_CHECKPOINT = 5


def compute_reachability(
    stages: DataFrame, batch_size: int = SEARCH_BATCH_SIZE
) -> DataFrame:
    """Return direct and reachable airport counts, with mean and maximum distance, per year and departure airport.

    Searches run backwards from their targets. Each target is one bit of a bitmask, so a row covers 64 searches.
    """
    links = checkpoint(
        build_directed_links(
            stages.filter(F.isnotnull(YEAR)), TOTAL_FLIGHTS, [YEAR]
        ).drop(WEIGHT)
    ).rows
    transitions = _build_transitions(
        links.selectExpr(YEAR, f"{TARGET} AS {SOURCE}", f"{SOURCE} AS {TARGET}"), YEAR
    )
    targets = add_row_numbers(
        links.select(YEAR, F.col(TARGET).alias(NODE)).distinct(),
        [F.col(NODE)],
        within=[YEAR],
    )
    targets = checkpoint(targets, most=F.coalesce(F.max(POSITION), F.lit(1)))
    target_bit = f"shiftleft(1L, CAST({POSITION} % {_WORD_BITS} AS int))"

    batch_results = []
    for batch_start in range(1, targets.metrics["most"] + 1, batch_size):
        state = targets.rows.filter(
            F.col(POSITION).between(batch_start, batch_start + batch_size - 1)
        ).selectExpr(
            YEAR,
            NODE,
            f"{POSITION} DIV {_WORD_BITS} AS word",
            f"{target_bit} AS seen",
            f"{target_bit} AS fresh",
            "0 AS farthest",
            "0L AS reachable",
            "0L AS total",
        )
        while True:
            state = _repartition_by_search(state, YEAR, "word")
            for _ in range(_HOPS_PER_CHECKPOINT):
                state = _propagate_bitmasks(state, transitions)
            stored = materialize_with_metrics(
                state, moving=F.count_if(F.col("fresh") != 0)
            )
            state = stored.parts
            if not stored.metrics["moving"]:
                break
        batch_results.append(
            checkpoint(_aggregate_reachability(state.filter("reachable > 0"))).rows
        )

    out_degrees = links.groupBy(YEAR, F.col(SOURCE).alias(NODE)).agg(
        F.count("*").alias("direct")
    )
    metric_exprs = (
        "direct",
        "reachable",
        "total / reachable AS mean_stages",
        "farthest AS max_stages",
    )
    totals = _aggregate_reachability(reduce(DataFrame.unionByName, batch_results))
    return out_degrees.join(totals, [YEAR, NODE]).selectExpr(
        YEAR, f"{NODE} AS {AIRPORT}", *metric_exprs
    )


def compute_betweenness(
    stages: DataFrame, batch_size: int = SEARCH_BATCH_SIZE
) -> DataFrame:
    """Return each airport's degree and unnormalised betweenness centrality.

    Direction, year and traffic are ignored. Shortest paths are counted forwards from each source, then
    dependencies are accumulated backwards (Brandes, "A Faster Algorithm for Betweenness Centrality", 2001).
    """
    links = checkpoint(
        symmetrize_links(
            build_directed_links(stages, TOTAL_FLIGHTS).drop(WEIGHT)
        ).distinct()
    ).rows
    degrees = links.groupBy(F.col(SOURCE).alias(NODE)).agg(F.count("*").alias("links"))
    airports = checkpoint(add_row_numbers(degrees, [F.col(NODE)]))

    def encode_endpoint(df: DataFrame, endpoint: str) -> DataFrame:
        node_ids = airports.rows.select(
            F.col(NODE).alias("code"), F.col(POSITION).alias(endpoint)
        )
        return (
            df.withColumnRenamed(endpoint, "code")
            .join(airports.as_lookup(node_ids), "code")
            .drop("code")
        )

    transitions = _build_transitions(
        encode_endpoint(encode_endpoint(links, SOURCE), TARGET)
    )
    scores = airports.rows.selectExpr(f"{POSITION} AS {NODE}", "0D AS credit")
    for batch_start in range(1, airports.count + 1, batch_size):
        sources = airports.rows.filter(
            F.col(POSITION).between(batch_start, batch_start + batch_size - 1)
        )
        dependencies = _accumulate_dependencies(
            _count_shortest_paths(
                sources.select(F.col(POSITION).alias(NODE)), transitions
            ),
            transitions,
        )
        combined = reduce(DataFrame.unionByName, dependencies, scores)
        scores = checkpoint(
            combined.groupBy(NODE).agg(F.sum("credit").alias("credit"))
        ).rows
    # Halve the scores because each pair of airports is searched from both endpoints.
    return airports.rows.join(
        scores.withColumnRenamed(NODE, POSITION), POSITION
    ).selectExpr(f"{NODE} AS {AIRPORT}", "links", "credit / 2 AS betweenness")


def _build_transitions(links: DataFrame, *within: str) -> Stored:
    """Return the transitions from ``node`` to ``onward``: one per link, plus a self-loop per node flagged ``stays``."""
    link_transitions = links.selectExpr(
        *within, f"{SOURCE} AS {NODE}", "false AS stays", f"{TARGET} AS onward"
    )
    nodes = links.selectExpr(
        *within, f"explode(array({SOURCE}, {TARGET})) AS {NODE}"
    ).distinct()
    return checkpoint(
        link_transitions.unionByName(
            nodes.selectExpr("*", "true AS stays", f"{NODE} AS onward")
        )
    )


def _repartition_by_search(state: DataFrame, *search_keys: str) -> DataFrame:
    return state.repartition(
        state.sparkSession.sparkContext.defaultParallelism, *search_keys
    )


def _expand_frontier(
    state: DataFrame, transitions: Stored, frontier_condition: str
) -> DataFrame:
    """Advance one hop: keep every row at its node and copy rows matching ``frontier_condition`` to each neighbour.

    The state is read only once, so hops can be chained in a single query plan.
    """
    exploded = state.selectExpr(
        "*",
        f"explode(IF({frontier_condition}, array(true, false), array(true))) AS stays",
    )
    joined = exploded.join(
        transitions.as_lookup(),
        [name for name in transitions.parts.columns if name != "onward"],
    )
    return joined.withColumn(NODE, F.col("onward"))


def _aggregate_exprs(grouped: GroupedData, *agg_exprs: str) -> DataFrame:
    return grouped.agg(*map(F.expr, agg_exprs))


def _previous_value_sql(col_name: str) -> str:
    """Return a SQL aggregate for the node's value before the hop, which is null if the node had no row."""
    return f"max(IF(stays, {col_name}, NULL))"


def _propagate_bitmasks(state: DataFrame, transitions: Stored) -> DataFrame:
    """Advance one hop. ``fresh`` bits mark targets just found at distance ``farthest``; neighbours are one hop further."""
    aggregated = _aggregate_exprs(
        _expand_frontier(state, transitions, "fresh != 0").groupBy(YEAR, "word", NODE),
        "bit_or(IF(stays, seen, 0L)) AS seen",
        "bit_or(IF(stays, 0L, fresh)) & ~bit_or(IF(stays, seen, 0L)) AS fresh",
        "max(IF(stays, 0, farthest + 1)) AS distance",
        *(
            f"nvl({_previous_value_sql(name)}, 0) AS {name}"
            for name in ("farthest", "reachable", "total")
        ),
    )
    return aggregated.selectExpr(
        YEAR,
        NODE,
        "word",
        "seen | fresh AS seen",
        "fresh",
        "IF(fresh != 0, distance, farthest) AS farthest",
        "reachable + bit_count(fresh) AS reachable",
        "total + bit_count(fresh) * distance AS total",
    )


def _aggregate_reachability(df: DataFrame) -> DataFrame:
    agg_exprs = (
        "sum(reachable) AS reachable",
        "sum(total) AS total",
        "max(farthest) AS farthest",
    )
    return _aggregate_exprs(df.groupBy(YEAR, NODE), *agg_exprs)


def _count_shortest_paths(sources: DataFrame, transitions: Stored) -> list[Stored]:
    """Return the nodes reached from each ``start``, with their ``distance`` and number of shortest ``paths``.

    The result is split into segments of up to ``_HOPS_PER_CHECKPOINT`` BFS levels each.
    """
    state = sources.selectExpr(
        f"{NODE} AS start", NODE, "0 AS distance", "1D AS paths", "true AS fresh"
    )
    segments = []
    for max_depth in itertools.count(_HOPS_PER_CHECKPOINT, _HOPS_PER_CHECKPOINT):
        state = _repartition_by_search(state, "start")
        for _ in range(_HOPS_PER_CHECKPOINT):
            state = _aggregate_exprs(
                _expand_frontier(state, transitions, "fresh").groupBy("start", NODE),
                "min(distance + IF(stays, 0, 1)) AS distance",
                f"nvl({_previous_value_sql('paths')}, sum(paths)) AS paths",
                "NOT bool_or(stays) AS fresh",
            )
        segments.append(
            materialize_with_metrics(
                state.filter(F.col("distance") > max_depth - _HOPS_PER_CHECKPOINT),
                deepest=F.max("distance"),
            )
        )
        if segments[-1].metrics["deepest"] != max_depth:
            return [segment for segment in segments if segment.count]
        # Links are symmetric, so any visited neighbour of the frontier is in one of the last two levels.
        state = segments[-1].parts.filter(F.col("distance") >= max_depth - 1)


def _accumulate_dependencies(
    segments: list[Stored], transitions: Stored
) -> list[DataFrame]:
    """Return each segment's dependencies as ``credit``. A level propagates when its ``turn`` counts down to zero."""
    dependencies, boundary = [], None
    for index, segment in reversed(list(enumerate(segments))):
        min_depth = index * _HOPS_PER_CHECKPOINT + 1
        max_depth = segment.metrics["deepest"] + (boundary is not None)
        state = segment.parts.selectExpr(
            "start", NODE, "paths", "0D AS credit", f"{max_depth} - distance AS turn"
        )
        state = _repartition_by_search(
            state if boundary is None else state.unionByName(boundary), "start"
        )
        for _ in range(max_depth - min_depth):
            aggregated = _aggregate_exprs(
                _expand_frontier(state, transitions, "turn = 0").groupBy("start", NODE),
                *(
                    f"{_previous_value_sql(name)} AS {name}"
                    for name in ("paths", "credit", "turn")
                ),
                "sum(IF(stays, 0D, (1 + credit) / paths)) AS owed",
            )
            state = aggregated.filter("turn IS NOT NULL").selectExpr(
                "start",
                NODE,
                "paths",
                "IF(turn = 1, paths * owed, credit) AS credit",
                "turn - 1 AS turn",
            )
        accumulated = materialize_with_metrics(
            state.filter(F.col("turn") > min_depth - segment.metrics["deepest"] - 1)
        ).parts
        dependencies.append(accumulated.select(NODE, "credit"))
        boundary = accumulated.filter("turn = 0")
    return dependencies
