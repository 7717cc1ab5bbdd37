"""Build the links (graph edges) between airports from flight stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.routes import has_distinct_endpoints
from skyledger.operators.totals import totals_by
from skyledger.schema import DESTINATION, ORIGIN

SOURCE = "source"
TARGET = "target"
WEIGHT = "weight"
NODE = "node"

IS_SELF_LOOP = f"{SOURCE} = {TARGET}"


def build_directed_links(
    stages: DataFrame, weight_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one link per route between two distinct non-null airports, weighted by the traffic total ``weight_col``."""
    endpoints = [F.col(ORIGIN).alias(SOURCE), F.col(DESTINATION).alias(TARGET)]
    return totals_by(
        stages.filter(has_distinct_endpoints()), [*within, *endpoints], weight_col
    ).withColumnRenamed(weight_col, WEIGHT)


def symmetrize_links(links: DataFrame, with_loops: bool = False) -> DataFrame:
    """Return each link and its reverse, plus a self-loop at each endpoint if ``with_loops`` is set.

    Self-loops let a single join fetch a node's own state along with that of its neighbours.
    """
    endpoint_pairs = [(SOURCE, TARGET), (TARGET, SOURCE)]
    if with_loops:
        endpoint_pairs += [(SOURCE, SOURCE), (TARGET, TARGET)]
    structs_sql = ", ".join(
        f"named_struct('{SOURCE}', {src}, '{TARGET}', {dst})"
        for src, dst in endpoint_pairs
    )
    other_cols = [name for name in links.columns if name not in (SOURCE, TARGET)]
    return links.selectExpr(*other_cols, f"inline(array({structs_sql}))")
