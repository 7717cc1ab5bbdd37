"""PageRank over the passenger flows between airports.

Teleports and jumps from dangling nodes are both uniformly distributed, so the scores are proportional to
the solution of ``score = 1 + damping * inflow``. The *residual* is the right-hand side of that equation
minus the current score, and the largest residual bounds the relative error of every score.

Repeatedly propagating the residuals along the links converges, but slowly where airports form chains or
isolated clusters. Every few steps, the best linear combination of the iterates therefore replaces the last
one (reduced rank extrapolation), which needs about a third as many passes over the links.
"""

import itertools
import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.network.links import (
    IS_SELF_LOOP,
    SOURCE,
    TARGET,
    WEIGHT,
    build_directed_links,
)
from skyledger.schema import AIRPORT, TOTAL_PASSENGERS
from skyledger.workspace import Stored, checkpoint

log = logging.getLogger(__name__)

_STEPS_PER_ROUND = 8
_STEP_PAIRS = list(
    itertools.combinations_with_replacement(range(_STEPS_PER_ROUND + 1), 2)
)


def pagerank(
    stages: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return each airport's ``score``: its stationary probability in a random walk weighted by passengers.

    With probability ``1 - damping``, and always at a dangling node, the walk teleports to a random airport.
    Scores sum to 1, and each is within a relative ``tolerance`` of its exact value.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must be from 0 to below 1, and the tolerance positive."
        )
    links = _build_transition_links(stages, damping)
    state = _checkpoint_with_metrics(
        links.rows.filter(IS_SELF_LOOP).selectExpr(
            SOURCE, "0D AS score", "1D AS residual_0"
        )
    )
    num_passes, extrapolate = 0, True
    while state.count and state.metrics["error"] > tolerance / (2 + tolerance):
        residuals, gram_matrix = _propagate_residuals(links, state)
        weights = _solve_extrapolation_weights(gram_matrix)
        # Extrapolation can stall on highly asymmetric networks, whereas plain iteration always converges.
        extrapolate = (
            extrapolate
            and weights @ gram_matrix @ weights
            <= damping ** (2 * _STEPS_PER_ROUND) * gram_matrix[0, 0]
        )
        if not extrapolate:
            weights = np.eye(_STEPS_PER_ROUND + 1)[-1]
        score = F.col("score") + _combine_residuals(1 - np.cumsum(weights))
        state = _checkpoint_with_metrics(
            residuals.select(
                SOURCE,
                score.alias("score"),
                _combine_residuals(weights).alias("residual_0"),
            )
        )
        num_passes += _STEPS_PER_ROUND
    log.info(
        "PageRank of %d airports took %d passes over the links", state.count, num_passes
    )
    score = F.col("score") / (state.metrics["total"] or 1.0)
    return state.rows.select(F.col(SOURCE).alias(AIRPORT), score.alias("score"))


def _build_transition_links(stages: DataFrame, damping: float) -> Stored:
    """Return each link with its damped transition probability as ``share``, plus a zero-weight self-loop per airport."""
    flows = checkpoint(
        build_directed_links(stages, TOTAL_PASSENGERS).filter(F.col(WEIGHT) > 0)
    )
    endpoints = flows.rows.selectExpr(
        f"stack(2, {SOURCE}, {WEIGHT}, {TARGET}, 0L) AS ({SOURCE}, outflow)"
    )
    airports = checkpoint(
        endpoints.groupBy(SOURCE).agg(F.sum("outflow").alias("outflow"))
    )
    share = damping * F.col(WEIGHT) / F.col("outflow")
    transitions = flows.rows.join(airports.as_lookup(), SOURCE).select(
        SOURCE, TARGET, share.alias("share")
    )
    return checkpoint(
        transitions.unionByName(
            airports.rows.selectExpr(SOURCE, f"{SOURCE} AS {TARGET}", "0D AS share")
        )
    )


def _checkpoint_with_metrics(state: DataFrame) -> Stored:
    return checkpoint(state, error=F.expr("max(abs(residual_0))"), total=F.sum("score"))


def _propagate_residuals(links: Stored, state: Stored) -> tuple[DataFrame, np.ndarray]:
    """Run one round and return the residuals of each step with their Gram matrix (pairwise dot products)."""
    df = state.rows
    carryover_aggs = [F.expr(f"max(IF({IS_SELF_LOOP}, score, NULL)) AS score")]
    for step in range(_STEPS_PER_ROUND):
        if links.is_small:
            joined = df.join(links.as_lookup(), SOURCE)
        else:
            joined = links.rows.join(
                state.as_lookup(df, growth=len(df.columns) / 3), SOURCE
            )
        carryover_aggs.append(
            F.expr(f"max(IF({IS_SELF_LOOP}, residual_{step}, NULL)) AS residual_{step}")
        )
        inflow = F.expr(f"sum(share * residual_{step}) AS residual_{step + 1}")
        df = joined.groupBy(F.col(TARGET).alias(SOURCE)).agg(*carryover_aggs, inflow)
    dot_products_sql = ", ".join(
        f"sum(residual_{i} * residual_{j})" for i, j in _STEP_PAIRS
    )
    residuals = checkpoint(df, products=F.expr(f"array({dot_products_sql})"))
    gram_matrix = np.zeros((_STEPS_PER_ROUND + 1, _STEPS_PER_ROUND + 1))
    for (i, j), dot_product in zip(_STEP_PAIRS, residuals.metrics["products"]):
        gram_matrix[i, j] = gram_matrix[j, i] = dot_product
    return residuals.rows, gram_matrix


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimise the squared norm of the combined residuals."""
    base_weights = np.eye(_STEPS_PER_ROUND + 1)[0]
    diff_matrix = np.diff(np.eye(_STEPS_PER_ROUND + 1))
    coefficients, *_ = np.linalg.lstsq(
        diff_matrix.T @ gram_matrix @ diff_matrix,
        -diff_matrix.T @ gram_matrix @ base_weights,
        rcond=1e-13,
    )
    return base_weights + diff_matrix @ coefficients


def _combine_residuals(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{float(weight)!r}D * residual_{step}"
            for step, weight in enumerate(weights)
        )
    )
