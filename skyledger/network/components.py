"""Connected components of the airport network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.network.links import IS_SELF_LOOP, NODE, SOURCE, TARGET, symmetrize_links
from skyledger.schema import AIRPORT, DESTINATION, ORIGIN, ROUTE, YEAR
from skyledger.workspace import Stored, checkpoint, materialize_with_metrics

COMPONENT = "component"


def connected_components(links: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, separately for each ``within`` group.

    Every node has a parent pointer to itself or a smaller node. In each iteration, a node and its parent both
    adopt the smallest grandparent in the node's neighbourhood (Zhang, Azad and Hu, "FastSV", 2020). This
    pointer jumping makes a chain converge in a number of iterations roughly logarithmic in its length.
    """
    links = checkpoint(
        symmetrize_links(
            links.select(*within, SOURCE, TARGET), with_loops=True
        ).distinct()
    ).rows
    pointers = materialize_with_metrics(
        links.groupBy(*within, F.col(SOURCE).alias(NODE)).agg(
            F.min(TARGET).alias(COMPONENT)
        )
    )
    while True:
        pointers = materialize_with_metrics(
            _update_pointers(links, pointers, within),
            moved=F.expr(f"count_if({COMPONENT} != previous)"),
        )
        if not pointers.metrics["moved"]:
            return pointers.rows.drop("previous")


def compute_yearly_components(stages: DataFrame) -> DataFrame:
    """Return each airport's component and its size per year. An airport with only self-loops is a singleton."""
    valid_stages = stages.dropna(subset=[YEAR, *ROUTE])
    links = valid_stages.select(
        YEAR, F.col(ORIGIN).alias(SOURCE), F.col(DESTINATION).alias(TARGET)
    ).distinct()
    members = connected_components(links, [YEAR]).withColumnRenamed(NODE, AIRPORT)
    sizes = members.groupBy(YEAR, COMPONENT).agg(F.count("*").alias("component_size"))
    return members.join(sizes, [YEAR, COMPONENT]).select(
        YEAR, AIRPORT, COMPONENT, "component_size"
    )


def _update_pointers(
    links: DataFrame, pointers: Stored, within: Sequence[str]
) -> DataFrame:
    """Run one FastSV iteration and return each node's new parent pointer with its ``previous`` one."""
    parent_lookup = pointers.rows.selectExpr(
        *within, f"{NODE} AS {COMPONENT}", f"{COMPONENT} AS onward"
    )
    grandparents = pointers.rows.join(
        pointers.as_lookup(parent_lookup), [*within, COMPONENT]
    ).selectExpr(*within, f"{NODE} AS {TARGET}", COMPONENT, "onward")
    min_grandparents = (
        links.join(pointers.as_lookup(grandparents, growth=2), [*within, TARGET])
        .groupBy(*within, SOURCE)
        .agg(
            F.expr("min(onward) AS best"),
            F.expr(f"max(IF({IS_SELF_LOOP}, {COMPONENT}, NULL)) AS previous"),
        )
    )
    updates = min_grandparents.selectExpr(
        *within,
        "best",
        f"stack(2, {SOURCE}, previous, previous, NULL) AS ({NODE}, previous)",
    )
    return updates.groupBy(*within, NODE).agg(
        F.expr(f"min(best) AS {COMPONENT}"), F.expr("max(previous) AS previous")
    )
