"""Airport community detection using the Louvain method (Blondel et al., 2008).

Each airport moves to the neighbouring community with the highest modularity gain. Communities are then
contracted into single nodes and the process repeats. Moves run in parallel, with a different half of the
nodes eligible in each sweep to prevent oscillation, and the best assignment seen is kept.
"""

import itertools
import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.network.components import COMPONENT, connected_components
from skyledger.network.links import (
    IS_SELF_LOOP,
    NODE,
    SOURCE,
    TARGET,
    WEIGHT,
    symmetrize_links,
    build_directed_links,
)
from skyledger.schema import AIRPORT, AIRPORT_CODE, REGION, TOTAL_FLIGHTS
from skyledger.workspace import Stored, checkpoint, materialize_with_metrics

log = logging.getLogger(__name__)

COMMUNITY = "community"


def detect_communities(
    stages: DataFrame, airports: DataFrame, min_gain: float = 0.002
) -> DataFrame:
    """Return each linked airport with its ``flights`` and ``community``, labelled by its smallest airport code.

    Every community is connected, and the modularity is at least that of grouping by the regions in ``airports``.
    The result is deterministic. The search stops once the modularity gain per sweep falls below ``min_gain``.
    """
    links = symmetrize_links(
        build_directed_links(stages, TOTAL_FLIGHTS), with_loops=True
    )
    graph = _Graph(links.withColumn(WEIGHT, F.expr(f"IF({IS_SELF_LOOP}, 0, {WEIGHT})")))
    assignment = _run_louvain(graph, graph.each_alone(), min_gain)

    # The prefix distinguishes an empty region name from a null region.
    regions = airports.select(
        F.col(AIRPORT_CODE).alias(NODE), F.concat(F.lit("in "), REGION).alias(COMMUNITY)
    )
    region_members = _checkpoint_members(
        graph.nodes().join(regions, NODE, "left").fillna("", COMMUNITY)
    )
    baseline, _ = graph.sweep(region_members, 0)
    if assignment.modularity < baseline.modularity:
        assignment = _run_louvain(graph, region_members, min_gain)
    log.info(
        "Modularity %.4f, against %.4f for the regions",
        assignment.modularity,
        baseline.modularity,
    )

    # Splitting a community into its connected components never lowers the modularity.
    components = connected_components(
        graph.between(assignment.members).filter("source_community = target_community")
    )
    flights = assignment.members.as_lookup(
        assignment.members.rows.selectExpr(NODE, "strength AS flights")
    )
    return components.join(flights, NODE).select(
        F.col(NODE).alias(AIRPORT), "flights", F.col(COMPONENT).alias(COMMUNITY)
    )


@dataclass(frozen=True)
class _CommunityAssignment:
    """The output of :func:`_checkpoint_members` and its modularity, kept exact so rounding cannot affect comparisons."""

    members: Stored
    modularity: Fraction


def _checkpoint_members(nodes: DataFrame, **metrics: Column) -> Stored:
    """Checkpoint each ``node`` with its ``strength``, its ``community`` and the ``volume`` of that community."""
    return checkpoint(
        nodes.withColumn(
            "volume", F.expr(f"sum(strength) OVER (PARTITION BY {COMMUNITY})")
        ),
        **metrics,
    )


class _Graph:
    """A symmetric weighted graph with a self-loop at every node. Each link carries its source's ``strength``."""

    def __init__(self, links: DataFrame):
        merged_links = links.groupBy(SOURCE, TARGET).agg(F.sum(WEIGHT).alias(WEIGHT))
        strength = F.sum(WEIGHT).over(Window.partitionBy(SOURCE))
        stored = materialize_with_metrics(
            merged_links.withColumn("strength", strength), weight=F.sum(WEIGHT)
        )
        self.links = stored.rows
        self.weight = stored.metrics["weight"] or 1

    def nodes(self) -> DataFrame:
        return self.links.filter(IS_SELF_LOOP).selectExpr(
            f"{SOURCE} AS {NODE}", "strength"
        )

    def each_alone(self) -> Stored:
        return _checkpoint_members(self.nodes().withColumn(COMMUNITY, F.col(NODE)))

    def between(self, members: Stored) -> DataFrame:
        """Return the links joined with the community of each endpoint."""
        links = self.links
        for endpoint in (SOURCE, TARGET):
            labels = members.rows.selectExpr(
                f"{NODE} AS {endpoint}", f"{COMMUNITY} AS {endpoint}_community"
            )
            links = links.join(members.as_lookup(labels), endpoint)
        return links

    def contracted(self, members: Stored) -> "_Graph":
        """Return the graph with each community contracted into a single node."""
        endpoint_exprs = (
            f"{endpoint}_community AS {endpoint}" for endpoint in (SOURCE, TARGET)
        )
        return _Graph(self.between(members).selectExpr(*endpoint_exprs, WEIGHT))

    def sweep(
        self, members: Stored, iteration: int
    ) -> tuple[_CommunityAssignment, Stored]:
        """Return ``members`` with their modularity, and the members after one sweep of moves, in a single pass."""
        neighbours = members.rows.selectExpr(f"{NODE} AS {TARGET}", COMMUNITY, "volume")
        can_move = f"getbit(xxhash64({SOURCE}, {iteration // 2}), 0) = {iteration % 2}"
        candidates = (
            self.links.join(members.as_lookup(neighbours), TARGET)
            .groupBy(SOURCE, "strength", COMMUNITY, "volume")
            .agg(
                F.expr(f"sum({WEIGHT}) AS pull"),
                F.expr(f"max(IF({IS_SELF_LOOP}, {WEIGHT}, NULL)) AS loop"),
            )
            .selectExpr("*", "loop IS NOT NULL AS is_own")
            .filter(f"is_own OR {can_move}")
        )
        # The link weight from a node to the other members of a community, minus the expected weight under the null model.
        gain = f"pull - coalesce(loop, 0) - strength / {self.weight} * (volume - IF(is_own, strength, 0))"
        best_moves = candidates.groupBy(F.col(SOURCE).alias(NODE), "strength").agg(
            F.expr(
                f"max(struct({gain}, is_own, {COMMUNITY})).{COMMUNITY} AS {COMMUNITY}"
            ),
            F.expr("max(IF(is_own, pull, 0)) AS own_pull"),
            F.expr("max(IF(is_own, volume, 0)) AS own_volume"),
        )
        updated = _checkpoint_members(
            best_moves,
            inside=F.expr("coalesce(sum(own_pull), 0)"),
            by_chance=F.expr(
                "coalesce(sum(CAST(strength AS decimal(18, 0)) * own_volume), 0)"
            ),
        )
        internal, expected = (
            Fraction(updated.metrics[name]) for name in ("inside", "by_chance")
        )
        return (
            _CommunityAssignment(
                members, internal / self.weight - expected / self.weight**2
            ),
            updated,
        )


def _run_louvain(
    graph: _Graph, initial_members: Stored, min_gain: float
) -> _CommunityAssignment:
    best = coarse = _sweep_until_converged(graph, initial_members, min_gain)
    while True:
        graph = graph.contracted(coarse.members)
        coarse = _sweep_until_converged(graph, graph.each_alone(), min_gain)
        gain = coarse.modularity - best.modularity
        if gain > 0:
            mapping = coarse.members.rows.selectExpr(
                f"{NODE} AS {COMMUNITY}", f"{COMMUNITY} AS merged"
            )
            merged = best.members.rows.join(
                coarse.members.as_lookup(mapping), COMMUNITY
            )
            members = _checkpoint_members(
                merged.selectExpr(NODE, "strength", f"merged AS {COMMUNITY}")
            )
            best = _CommunityAssignment(members, coarse.modularity)
        if gain <= min_gain:
            return best


def _sweep_until_converged(
    graph: _Graph, members: Stored, min_gain: float
) -> _CommunityAssignment:
    """Sweep until two consecutive sweeps gain at most ``2 * min_gain`` in total, and return the best assignment."""
    best_history: list[_CommunityAssignment] = []
    for iteration in itertools.count():
        assignment, members = graph.sweep(members, iteration)
        best_history.append(
            max(
                [*best_history[-1:], assignment],
                key=lambda candidate: candidate.modularity,
            )
        )
        if (
            iteration >= 2
            and best_history[-1].modularity - best_history[-3].modularity
            <= 2 * min_gain
        ):
            return best_history[-1]
