"""Ranked lexical search using integer BM25 and term-partitioned, pipelined query evaluation.

Each pipeline stage handles the terms in one document frequency range. Queries move between stages in batches
called *bundles*, which carry a sparse accumulator for each document matched so far, and each stage adds its
terms' scores (Moffat, Webber, Zobel and Baeza-Yates, "A Pipelined Architecture for Distributed Text Query
Evaluation", 2007). Rare terms are processed first to keep the number of accumulators low. The final stage
scores the most frequent terms and selects the top k directly, so its accumulators are never shuffled.

Posting lists are split into *segments* with a bounded number of documents, and each bundle is evaluated against
each segment independently. Even a term that occurs in every document therefore causes no task skew.
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    as_bytes,
    limit_arrow_batch_size,
    make_list_array,
    rebatch_by_size,
)
from skyledger.llm.words import sizes_to_offsets, count_distinct_keys
from skyledger.operators.ranking import add_row_numbers
from skyledger.schema import POSITION
from skyledger.workspace import (
    Stored,
    checkpoint,
    materialize_to_parquet,
    materialize_with_metrics,
)

SEGMENT_BYTES = 8 << 20
BUNDLE_ITEMS = 256

# Document frequency thresholds, as fractions of the corpus. A term's stage is the number of thresholds it exceeds.
STAGE_SHARES = (1 / 64, 1 / 8)

# A term is a run of digits, letters and non-ASCII characters. Only A-Z are lowercased.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_DELIMITERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_ROUTING_KEYS = ["segment", "bundle"]
_BUNDLE_SCHEMA = "segment long, bundle int, doc_ids array<long>, lengths array<int>, gaps array<int>, sums array<long>"


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` as a percentage."""

    saturation_tenths: int = 20
    length_percent: int = 50

    def __post_init__(self) -> None:
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "The saturation cannot be negative, and the percentage lies between 0 and 100."
            )


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index: posting lists and document metadata per segment, plus total ``documents`` and ``terms``."""

    postings: DataFrame
    segments: DataFrame
    segment_count: int
    documents: int
    terms: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        scoring: BM25Params = BM25Params(),
        stage_thresholds: Sequence[float] = STAGE_SHARES,
        bundle_items: int = BUNDLE_ITEMS,
    ) -> DataFrame:
        """Return the top ``k`` documents with a positive score for each query, as item_id, rank, doc_id and score.

        Each query has an ``item_id`` and a ``text``. Given ``N`` documents with ``L`` terms in total, a term with
        document frequency ``df`` has weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of ``n``
        terms has length norm ``m = 100 - b + b * n * N // L``. Each distinct query term that occurs ``tf`` times
        in the document adds ``weight * (10**9 * tf // (1000 * tf + k1 * m))`` to its score.

        Ties are broken by ascending ``doc_id``, nulls last. A query that is null or has no terms returns no
        results, as does any query against an empty index. Queries may be of any length and are not deduplicated.
        """
        if k < 1 or bundle_items < 1:
            raise ValueError(
                "At least one document per item and one item per bundle are needed."
            )
        numbered_queries = add_row_numbers(
            queries.select("item_id", "text"), [F.col("item_id"), F.col("text")]
        )
        stored_queries = materialize_with_metrics(
            numbered_queries.select(
                (F.col(POSITION) - 1).alias("item"), "item_id", "text"
            )
        )
        query_postings = self._owned_postings(
            stored_queries, stage_thresholds, bundle_items
        )

        bundle_count = max(math.ceil(stored_queries.count / bundle_items), 1)
        bundles = self.segments.selectExpr(
            "*",
            f"explode(sequence(0, {bundle_count - 1})) AS bundle",
            "CAST(array() AS array<int>) AS gaps",
            "CAST(array() AS array<long>) AS sums",
        )
        scorer = _BundleScorer(scoring, self.documents, self.terms, bundle_items, k)
        num_partitions = max(
            self.segment_count * bundle_count // 8,
            queries.sparkSession.sparkContext.defaultParallelism,
        )

        def run_stage(
            stage: int,
            input_bundles: DataFrame,
            stage_fn: Callable[..., pa.Table],
            schema: str,
        ) -> DataFrame:
            inputs = input_bundles, query_postings.filter(F.col("stage") == stage)
            grouped_bundles, grouped_postings = (
                df.repartition(num_partitions, *_ROUTING_KEYS).groupBy(*_ROUTING_KEYS)
                for df in inputs
            )
            return grouped_bundles.cogroup(grouped_postings).applyInArrow(
                lambda bundle, postings: stage_fn(bundle, postings), schema
            )

        for stage in range(len(stage_thresholds)):
            bundles = run_stage(stage, bundles, scorer.pass_on, _BUNDLE_SCHEMA)
        candidates = run_stage(
            len(stage_thresholds),
            bundles,
            scorer.select,
            "item long, doc_id long, score long",
        )

        rank = F.row_number().over(
            Window.partitionBy("item").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        top_k = candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
        results = top_k.join(
            stored_queries.as_lookup(stored_queries.rows.drop("text")), "item"
        )
        return results.select("item_id", "rank", "doc_id", "score")

    def _owned_postings(
        self, queries: Stored, stage_thresholds: Sequence[float], bundle_items: int
    ) -> DataFrame:
        """Return the posting lists each ``bundle`` needs, with the query ``slots``, IDF ``weight`` and ``stage``."""
        lowercase_text = F.translate(
            "text", string.ascii_uppercase, string.ascii_lowercase
        )
        terms = F.explode(
            F.array_distinct(
                F.regexp_extract_all(lowercase_text, F.lit(_TERM_PATTERN), 0)
            )
        )
        query_terms = materialize_with_metrics(
            queries.rows.select("item", terms.alias("term"))
            .groupBy(
                F.col("term").cast("binary").alias("term"),
                F.expr(f"int(item div {bundle_items}) AS bundle"),
            )
            .agg(F.collect_list(F.col("item") % bundle_items).alias("slots"))
        )
        matched_postings = materialize_with_metrics(
            self.postings.join(query_terms.as_lookup(), "term")
        ).parts
        doc_freq = F.sum(F.size("places"))
        idf = F.floor(
            1000 * F.log(F.lit(2.0 * self.documents + 2) / (2 * doc_freq + 1))
        )
        stage = sum(
            (
                (doc_freq > threshold * self.documents).cast("int")
                for threshold in stage_thresholds
            ),
            F.lit(0),
        )
        term_weights = checkpoint(
            matched_postings.groupBy("term", "bundle").agg(
                idf.alias("weight"), stage.alias("stage")
            )
        )
        return (
            matched_postings.join(term_weights.as_lookup(), ["term", "bundle"])
            .filter("weight > 0")
            .drop("term")
        )


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> LexicalIndex:
    """Build a full-text inverted index in one pass, without a shuffle, and write it to shared storage.

    Texts that are null or have no terms are neither counted nor matched. Every row is a separate document,
    including duplicates and regardless of its id. A segment holds about ``segment_bytes`` of text, or a single
    longer text. Empty input produces an empty index.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, table in enumerate(
            rebatch_by_size(batches, segment_bytes), first_segment_id
        ):
            yield from _invert_segment(segment_id, table.sort_by("doc_id"))

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), as_bytes().alias("text"))
    schema = "segment long, term binary, places array<int>, counts array<int>, doc_ids array<long>"
    index_df = materialize_to_parquet(texts.mapInArrow(index_partition, schema))
    segments = checkpoint(
        index_df.filter("term IS NULL").selectExpr(
            "segment", "doc_ids", "counts AS lengths"
        ),
        documents=F.expr("coalesce(sum(size(array_remove(lengths, 0))), 0)"),
        terms=F.expr(
            "coalesce(sum(aggregate(lengths, 0L, (total, n) -> total + n)), 0)"
        ),
    )
    postings = index_df.filter("term IS NOT NULL").drop("doc_ids")
    return LexicalIndex(postings, segments.parts, segments.count, **segments.metrics)


def _invert_segment(segment_id: int, docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield a row per term with its document indices (``places``), then a null-term row of document ids and lengths."""
    normalized_texts = [
        text.translate(_DELIMITERS_TO_SPACES).strip() or None
        for text in docs["text"].to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(normalized_texts, pa.binary()).view(pa.string())
    )
    lengths = pc.list_value_length(tokens).fill_null(0)
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    token_doc_idx = np.repeat(np.arange(len(docs)), lengths.to_numpy())
    term_doc_keys, counts = count_distinct_keys(
        encoded.indices.to_numpy().astype(np.int64) * len(docs) + token_doc_idx
    )
    terms = encoded.dictionary
    offsets = np.searchsorted(term_doc_keys, np.arange(len(terms) + 1) * len(docs))
    doc_idx, counts = (
        make_list_array(offsets, values.astype(np.int32))
        for values in (term_doc_keys % len(docs), counts)
    )
    doc_ids, lengths = (
        make_list_array([0, len(docs)], values)
        for values in (docs["doc_id"].combine_chunks(), lengths)
    )
    for columns in (
        [terms, doc_idx, counts, pa.nulls(len(terms), doc_ids.type)],
        [pa.nulls(1, terms.type), pa.nulls(1, doc_idx.type), lengths, doc_ids],
    ):
        segment_ids = np.full(len(columns[0]), segment_id)
        yield pa.record_batch(
            [segment_ids, *columns],
            names=["segment", "term", "places", "counts", "doc_ids"],
        )


@dataclass(frozen=True)
class _BundleScorer:
    """Scores one query bundle against one segment within a pipeline stage.

    Accumulators form a matrix indexed by query slot and document index. Only nonzero entries are passed between
    stages: ``gaps`` holds their delta-encoded flat indices and ``sums`` their values.
    """

    scoring: BM25Params
    documents: int
    terms: int
    bundle_items: int
    k: int

    def pass_on(self, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        """Return the bundle with this stage's scores added to its accumulators."""
        scores = self._added(bundle, postings).ravel()
        nonzero_idx = np.flatnonzero(scores)
        accumulators = {
            "gaps": np.diff(nonzero_idx, prepend=0).astype(np.int32),
            "sums": scores[nonzero_idx],
        }
        passthrough = {
            name: bundle[name] for name in (*_ROUTING_KEYS, "doc_ids", "lengths")
        }
        return pa.table(
            passthrough
            | {
                name: make_list_array([0, len(nonzero_idx)], values)
                for name, values in accumulators.items()
            }
        )

    def select(self, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        """Return each query's top k documents in the segment. Documents are sorted by id, so their index breaks ties."""
        scores = self._added(bundle, postings)
        kth = max(scores.shape[1] - self.k, 0)
        slot, doc_idx = np.nonzero(
            scores >= np.maximum(np.partition(scores, kth, axis=1)[:, [kth]], 1)
        )
        sort_idx = np.lexsort((-scores[slot, doc_idx], slot))
        top_k_idx = sort_idx[
            np.arange(len(slot)) - np.searchsorted(slot, slot) < self.k
        ]
        slot = slot[top_k_idx]
        doc_idx = doc_idx[top_k_idx]
        query_idx = bundle["bundle"][0].as_py() * self.bundle_items + slot
        return pa.table(
            {
                "item": query_idx,
                "doc_id": bundle["doc_ids"][0].values.take(doc_idx),
                "score": scores[slot, doc_idx],
            }
        )

    def _added(self, bundle: pa.Table, postings: pa.Table) -> np.ndarray:
        b = self.scoring.length_percent
        length_norms = np.array(
            [
                100 - b + b * n * self.documents // max(self.terms, 1)
                for n in bundle["lengths"][0].as_py()
            ]
        )
        scores = np.zeros((self.bundle_items, len(length_norms)), np.int64)
        scores.ravel()[np.cumsum(_flatten_list_column(bundle["gaps"]))] = (
            _flatten_list_column(bundle["sums"])
        )

        doc_idx, term_freqs, slots = (
            _flatten_list_column(postings[name])
            for name in ("places", "counts", "slots")
        )
        saturated_tf = (
            10**9
            * term_freqs
            // (
                1000 * term_freqs
                + self.scoring.saturation_tenths * length_norms[doc_idx]
            )
        )
        weights = postings["weight"].to_pylist()
        for weight, doc_slice, slot_slice in zip(
            weights, _list_slices(postings["places"]), _list_slices(postings["slots"])
        ):
            scores[slots[slot_slice, None], doc_idx[doc_slice]] += (
                weight * saturated_tf[doc_slice]
            )
        return scores


def _flatten_list_column(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().astype(np.int64)


def _list_slices(column: pa.ChunkedArray) -> Iterator[slice]:
    offsets = sizes_to_offsets(pc.list_value_length(column).to_numpy()).tolist()
    return map(slice, offsets, offsets[1:])
