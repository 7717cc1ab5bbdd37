"""Size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import as_bytes
from skyledger.workspace import checkpoint, materialize_with_metrics


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample: at most ``examples`` documents and ``text_bytes`` of text in total."""

    examples: int = 20_000
    text_bytes: int = 80 << 20


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, limits: SampleLimits, *extra_cols: Column
) -> DataFrame:
    """Sample documents by a hash of their id, returning ``doc_id``, ``label``, binary ``text`` and ``extra_cols``.

    ``labels_df`` has ``doc_id`` and ``label``. Labels other than 0 and 1, null ids, and ids with conflicting labels
    are ignored. Rows are deduplicated by id and by (text, label), since duplicates add no information. Texts
    larger than a tenth of the byte limit are excluded, so that no single text can dominate the sample.
    """
    sample_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels_df = (
        labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs_df.select("doc_id"), "doc_id", "semi")
        .select("doc_id", "label")
        .orderBy(*sample_order)
        .limit(limits.examples)
    )
    sampled_docs_df = materialize_with_metrics(
        docs_df.select(
            "doc_id", F.struct(as_bytes().alias("text"), *extra_cols).alias("row")
        )
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .filter(F.length("row.text") * 10 <= limits.text_bytes)
        .groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .select("doc_id", "label", "row.*")
    ).parts
    ids_within_limit = checkpoint(
        sampled_docs_df.groupBy(
            F.xxhash64("text"), "label", F.length("text").alias("bytes")
        )
        .agg(F.min("doc_id").alias("doc_id"))
        .select(
            "doc_id", F.sum("bytes").over(Window.orderBy(*sample_order)).alias("so_far")
        )
        .filter(F.col("so_far") <= limits.text_bytes)
        .drop("so_far")
    )
    return sampled_docs_df.join(F.broadcast(ids_within_limit.rows), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
