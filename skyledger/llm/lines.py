"""Boilerplate removal: drop lines that appear on many distinct sites.

A line repeated within one site may be content, but a line shared by many sites is a banner, a licence or
syndicated text. This module uses only DataFrame operations, and lines are shuffled as 128-bit hashes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import temp_column_name
from skyledger.workspace import Stored, checkpoint, materialize_with_metrics

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6
_WHITESPACE_CHARS = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
    count_column: str = "n_lines_removed",
) -> DataFrame:
    """Remove lines that appear in at least ``min_sites`` sources, recording the number removed in ``count_column``.

    Texts are split on line feeds, and lines are trimmed before comparison. Blank lines are always kept. With
    ``keep_first``, a line is also kept in the document with the smallest id that contains it, so one copy of
    widely duplicated text is retained. A null source counts as one site, and duplicate rows do not increase the
    site count. Every row is returned regardless of its id: null text stays null, and a text with all its lines
    removed becomes an empty string. Texts may be of any length. Empty input produces empty output.
    """
    if min_sites < 1:
        raise ValueError("A line is on one site at least.")
    occurrences = materialize_with_metrics(_explode_lines(docs)).rows
    boilerplate = _find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    lines_to_remove = occurrences.join(boilerplate.as_lookup(), "line")
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            ~F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
        )

    doc_id_col, hash_col, positions_col, lines_col = (
        temp_column_name() for _ in range(4)
    )
    removals = materialize_with_metrics(
        lines_to_remove.groupBy(
            F.col("doc_id").alias(doc_id_col), F.col("content").alias(hash_col)
        ).agg(F.collect_set("position").alias(positions_col))
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(doc_id_col)) & (
        F.xxhash64("text") == F.col(hash_col)
    )
    has_removals = F.isnotnull(positions_col)
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), positions_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col(lines_col)[position]),
        "\n",
    )
    return (
        docs.join(removals.as_lookup(), join_condition, "left")
        .withColumn(lines_col, F.when(has_removals, F.split("text", "\n")))
        .withColumn("text", F.when(has_removals, cleaned_text).otherwise(F.col("text")))
        .withColumn(
            count_column, F.when(has_removals, F.size(positions_col)).otherwise(0)
        )
        .drop(doc_id_col, hash_col, positions_col, lines_col)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the hash and position of each non-blank line. The ``content`` hash distinguishes rows that share an id."""
    hashed_docs = docs.select(
        "doc_id",
        F.xxhash64("text").alias("content"),
        F.xxhash64("source").alias("site"),
        "text",
    )
    return (
        hashed_docs.select(
            "doc_id",
            "content",
            "site",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE_CHARS)))
        .filter(F.col("line") != "")
        .withColumn("line", F.unhex(F.md5("line")))
    )


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> Stored:
    """Return the lines that appear on at least ``min_sites`` sites, each with its ``first_doc_id``.

    Each task pre-aggregates a line's sites into one HyperLogLog sketch before the shuffle, so frequent lines
    cause no skew. Only lines whose estimate is near the threshold are counted exactly, and occurrences are
    deduplicated by line and site before that join.
    """
    margin = 1 + min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(1 << sketch_bits)
    candidates = checkpoint(
        occurrences.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(F.col("sites") >= min_sites - margin)
    )
    is_above_margin = F.col("sites") >= min_sites + margin
    verified_lines = (
        occurrences.select("line", "site")
        .distinct()
        .join(candidates.as_lookup(candidates.rows.filter(~is_above_margin)), "line")
        .groupBy("line", "first_doc_id")
        .agg(F.count("*").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return checkpoint(
        candidates.rows.filter(is_above_margin)
        .unionByName(verified_lines)
        .drop("sites")
    )
