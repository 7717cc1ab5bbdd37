"""Exact pairwise set intersection sizes, without generating every pair of owners for each item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.workspace import checkpoint

_WORD_BITS = 32


def count_intersections(
    memberships: DataFrame, owner_col: str, item_cols: Sequence[str], within: str
) -> DataFrame:
    """Return ``shared``, ``size_a`` and ``size_b`` for each pair of owners that share an item within a group.

    ``owner_a`` sorts before ``owner_b``. All columns must be non-null; duplicate rows count once.

    The owners of each item are packed into bitmasks, and each owner sums the masks of its items per bit
    position. A pair of owners therefore produces only one row, however many items they have in common.
    """
    memberships = checkpoint(
        memberships.select(within, owner_col, *item_cols).distinct()
    ).rows
    owners = checkpoint(
        memberships.groupBy(within, owner_col)
        .agg(F.count("*").alias("size"))
        .withColumn(
            "number",
            F.row_number().over(Window.partitionBy(within).orderBy(owner_col)) - 1,
        )
    )
    indexed = memberships.join(owners.as_lookup(), [within, owner_col]).select(
        within, *item_cols, "number"
    )
    word_index = F.expr(f"number DIV {_WORD_BITS}")
    masks = indexed.groupBy(within, *item_cols, word_index.alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1, number % {_WORD_BITS}))").alias("mask")
    )
    bit_counts_sql = ", ".join(f"sum(getbit(mask, {bit}))" for bit in range(_WORD_BITS))
    intersections = (
        indexed.join(masks, [within, *item_cols])
        .filter(F.col("word") >= word_index)
        .groupBy(within, F.col("number").alias("number_a"), "word")
        .agg(F.expr(f"array({bit_counts_sql})").alias("counts"))
        .select(
            within, "number_a", "word", F.posexplode("counts").alias("bit", "shared")
        )
        .withColumn("number_b", F.col("word") * _WORD_BITS + F.col("bit"))
        .filter((F.col("shared") > 0) & (F.col("number_a") < F.col("number_b")))
    )
    for side in "ab":
        renames = {
            owner_col: f"owner_{side}",
            "size": f"size_{side}",
            "number": f"number_{side}",
        }
        intersections = intersections.join(
            owners.as_lookup(owners.rows.withColumnsRenamed(renames)),
            [within, f"number_{side}"],
        )
    return intersections.select(
        within, "owner_a", "owner_b", "size_a", "size_b", "shared"
    )
