"""Score toxicity with a k-nearest-neighbour classifier, returning the labelled neighbours as evidence.

Each text is a TF-IDF vector over all words in the examples. With equal weights, neighbours would match on topic
rather than tone, so words that are significantly more frequent in toxic examples are upweighted. Byte 4-grams
with the same association are added as terms, since they generalise to unseen word forms. Exact cosine neighbours
are retrieved from a block-max inverted index, and their votes are weighted by similarity. The voting parameters
and calibration are fitted by cross-validation on the labelled sample.
"""

import itertools
import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    as_bytes,
    limit_arrow_batch_size,
    cut_between_words,
    make_list_array,
    apply_text_udf,
    slices,
    make_struct_array,
    with_struct_fields,
)
from skyledger.llm.block_max import BlockMaxIndex, SharedArray, Vectors
from skyledger.llm.labelled import SampleLimits, sample_labelled_docs, sigmoid
from skyledger.llm.words import (
    Words,
    sizes_to_offsets,
    offsets_to_run_ids,
    count_distinct_keys,
    sliding_byte_windows,
)
from skyledger.sources import files
from skyledger.workspace import new_scratch_path

NUM_NEIGHBOURS = 15
EMPHASIS = 8
THRESHOLD = 0.7

# A term is toxicity-associated if its G-test is significant at the 0.1% level and it has this lift in toxic texts.
_LEAST_G, _LEAST_LIFT = 10.83, 8

# The index has one view per held-out fold, followed by a view of all examples.
_NUM_FOLDS = _WHOLE_VIEW = 5

# Grid search values for the voting hyperparameters.
_POWER_GRID = (1, 2, 4)
_PRIOR_WEIGHT_GRID = (0, *(2.0**power for power in range(-4, 6)))

_DELIMITERS = (string.punctuation + string.whitespace).encode()
_DELIMITERS_TO_NEWLINES = bytes.maketrans(_DELIMITERS, b"\n" * len(_DELIMITERS))
_EVIDENCE_SCHEMA = "array<struct<doc_id: long, label: int, cosine: double>>"
_SIGN_BIT = np.int64(-1 << 63)


class Vocabulary:
    """Maps sorted terms to ids. N-grams use a separate lookup table, which is small and queried far more often."""

    def __init__(self, terms: SharedArray):
        sorted_terms = terms.mapped()
        self._words, self._pieces = map(
            pd.Index, np.split(sorted_terms, [np.searchsorted(sorted_terms, 0)])
        )

    def __len__(self) -> int:
        return len(self._words) + len(self._pieces)

    def count(self, texts: Sequence[bytes]) -> Vectors:
        """Return the term frequencies of each text."""
        flat_indices, width = [], max(len(self), 1)
        for terms, text_idx in _iter_term_occurrences(texts):
            num_words = np.count_nonzero(terms < 0)
            lookups = (self._words, slice(num_words), 0), (
                self._pieces,
                slice(num_words, None),
                len(self._words),
            )
            for table, term_slice, id_offset in lookups:
                term_ids = table.get_indexer(terms[term_slice])
                matches = np.flatnonzero(term_ids >= 0)
                flat_indices.append(
                    text_idx[term_slice][matches] * width
                    + term_ids[matches]
                    + id_offset
                )
        keys, counts = count_distinct_keys(np.concatenate(flat_indices))
        return Vectors(
            np.searchsorted(keys, np.arange(len(texts) + 1) * width),
            keys % width,
            counts,
        )


@dataclass(frozen=True)
class Vote:
    """Converts neighbour cosines and labels (one row of each per text) into a toxicity probability.

    Each neighbour is weighted by its cosine raised to ``power``. ``standing`` is a prior weight for the clean
    class, which low-similarity neighbours cannot outweigh. A logistic curve calibrates the toxic share of all votes.
    """

    power: int
    standing: float
    intercept: float = 0
    slope: float = 0

    @classmethod
    def fitted(
        cls, cosines: np.ndarray, labels: np.ndarray, true_labels: np.ndarray
    ) -> "Vote":
        """Grid-search the voting parameters and return the calibrated vote with the lowest :meth:`loss`."""
        rules = itertools.starmap(
            cls, itertools.product(_POWER_GRID, _PRIOR_WEIGHT_GRID)
        )
        votes = (
            cls(
                rule.power,
                rule.standing,
                *_fit_platt_scaling(rule.share(cosines, labels), true_labels),
            )
            for rule in rules
        )
        return min(votes, key=lambda vote: vote.loss(cosines, labels, true_labels))

    def share(self, cosines: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the weighted share of toxic votes for each text."""
        weights = cosines**self.power
        return (weights * labels).sum(axis=1) / np.maximum(
            weights.sum(axis=1) + self.standing, 1e-300
        )

    def logit(self, cosines: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log odds of each text being toxic."""
        return self.intercept + self.slope * self.share(cosines, labels)

    def loss(
        self, cosines: np.ndarray, labels: np.ndarray, true_labels: np.ndarray
    ) -> float:
        """Return the mean log loss against ``true_labels``."""
        return np.logaddexp(
            0, (1 - 2 * true_labels) * self.logit(cosines, labels)
        ).sum() / max(len(true_labels), 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the ``terms`` and example ``index``, both in the shared directory, and the voting rule.

    ``loss`` is the cross-validation log loss, which can be used to compare settings without additional labels.
    """

    terms: SharedArray
    index: dict[str, SharedArray]
    neighbours: int
    vote: Vote
    loss: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the toxicity probability) and ``evidence`` (the neighbours that voted) to the documents.

        Texts are scored in full, row by row and without a shuffle. A text that shares no term with any
        example, such as a null or empty one, has no evidence and the lowest score. Ties between neighbours
        are broken by the smaller id. Very long texts are processed in chunks, which does not affect the result.
        An empty table returns no rows.
        """

        def make_scorer() -> Callable[[list[bytes]], pa.Array]:
            vocabulary = Vocabulary(self.terms)
            index = BlockMaxIndex.mapped(self.index)

            def score_texts(texts: list[bytes]) -> pa.Array:
                slots, cosines = index.search(
                    vocabulary.count(texts), self.neighbours, _WHOLE_VIEW
                )
                is_match = cosines > 0
                labels = _lookup_labels(index, slots, cosines)
                evidence = make_struct_array(
                    doc_id=index.ids[slots[is_match]],
                    label=labels[is_match],
                    cosine=cosines[is_match],
                )
                score = sigmoid(self.vote.logit(cosines, labels))
                return make_struct_array(
                    score=score,
                    evidence=make_list_array(
                        sizes_to_offsets(is_match.sum(axis=1)), evidence
                    ),
                )

            return score_texts

        prediction_col = apply_text_udf(
            make_scorer, f"score double, evidence {_EVIDENCE_SCHEMA}", as_bytes()
        )
        return with_struct_fields(docs, prediction_col, ["score", "evidence"])

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving the input schema."""
        nested_df = docs.select(F.struct("*").alias("document"), "text")
        return (
            self.score(nested_df).where(F.col("score") < threshold).select("document.*")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    bound: SampleLimits = SampleLimits(),
    emphasis: float = EMPHASIS,
) -> ToxicityModel:
    """Fit a model on a sample drawn by :func:`sample_labelled_docs` within the ``bound`` limits.

    Document frequencies are computed over all of ``docs``. Toxicity-associated terms are weighted ``emphasis``
    times as much as other words. With no labels, or only one class, every score is approximately the smoothed
    proportion of label 1.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    model_dir = files.qualify_path(spark, new_scratch_path(spark, "examples"))
    sample_df = sample_labelled_docs(docs, labels, bound).withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
    )
    selected_terms, is_toxic_term = _select_terms(sample_df)
    terms = SharedArray.write(f"{model_dir}/terms", selected_terms)
    weights = np.where(is_toxic_term, np.float32(emphasis), selected_terms < 0)
    weights *= _compute_idf(docs, terms)
    index = _build_example_index(sample_df, terms, weights).write(model_dir)
    cv_results = _cross_validate(sample_df, terms, index, neighbours)
    vote = Vote.fitted(*cv_results)
    return ToxicityModel(terms, index, neighbours, vote, vote.loss(*cv_results))


def _build_example_index(
    sample_df: DataFrame, terms: SharedArray, weights: np.ndarray
) -> BlockMaxIndex:
    def make_counter() -> Callable[[list[bytes]], pa.Array]:
        vocabulary = Vocabulary(terms)

        def count_terms(texts: list[bytes]) -> pa.Array:
            vectors = vocabulary.count(texts)
            term_ids, counts = (
                make_list_array(vectors.bounds, values.astype(np.int32))
                for values in (vectors.terms, vectors.values)
            )
            return make_struct_array(terms=term_ids, counts=counts)

        return count_terms

    term_counts_col = apply_text_udf(
        make_counter, "terms array<int>, counts array<int>", F.col("text")
    ).alias("found")
    table = (
        sample_df.select(F.col("doc_id").cast("long"), "label", "fold", term_counts_col)
        .toArrow()
        .flatten()
    )
    ids, labels, folds = (np.array(table[name]) for name in ("doc_id", "label", "fold"))
    offsets = sizes_to_offsets(pc.list_value_length(table["found.terms"]).to_numpy())
    term_ids, values = (
        pc.list_flatten(table[name]) for name in ("found.terms", "found.counts")
    )
    narrowest_type = pa.from_numpy_dtype(
        np.min_scalar_type(pc.max(values).as_py() or 0)
    )
    counts = Vectors(
        offsets, term_ids.to_numpy(), values.cast(narrowest_type).to_numpy()
    )
    # Release the Arrow buffers first, because building the index needs as much memory again.
    del table, term_ids, values
    pa.default_memory_pool().release_unused()
    return BlockMaxIndex.build(
        counts, ids, labels, weights, visible=folds != np.arange(len(weights))[:, None]
    )


def _cross_validate(
    sample_df: DataFrame,
    terms: SharedArray,
    index_arrays: dict[str, SharedArray],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each example's out-of-fold neighbour cosines and labels, along with its true label."""

    def make_searcher() -> Callable[[list[bytes], list[int]], pa.Array]:
        vocabulary = Vocabulary(terms)
        index = BlockMaxIndex.mapped(index_arrays)

        def find_neighbours(texts: list[bytes], folds: list[int]) -> pa.Array:
            counts = vocabulary.count(texts)
            slots = np.zeros((len(texts), k), np.int64)
            cosines = np.zeros((len(texts), k))
            for fold in set(folds):
                rows = np.flatnonzero(np.equal(folds, fold))
                slots[rows], cosines[rows] = index.search(
                    counts.take(rows), k, view=fold
                )
            offsets = np.arange(len(texts) + 1) * k
            labels = _lookup_labels(index, slots, cosines)
            return make_struct_array(
                cosines=make_list_array(offsets, cosines.ravel()),
                labels=make_list_array(offsets, labels.ravel()),
            )

        return find_neighbours

    neighbours_col = apply_text_udf(
        make_searcher,
        "cosines array<double>, labels array<int>",
        F.col("text"),
        F.col("fold"),
    )
    table = (
        sample_df.select("doc_id", "label", neighbours_col.alias("near"))
        .toArrow()
        .flatten()
        .sort_by("doc_id")
    )
    cosines, labels = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("near.cosines", "near.labels")
    )
    return cosines.reshape(-1, k), labels.reshape(-1, k), table["label"].to_numpy()


def _lookup_labels(
    index: BlockMaxIndex, slots: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    labels = np.zeros(slots.shape, np.int32)
    labels[cosines > 0] = index.labels[slots[cosines > 0]]
    return labels


def _iter_term_occurrences(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield :func:`_extract_terms` results for a batch. Only the last text can be long, so it is split into chunks."""
    first_chunk, *remaining_chunks = cut_between_words(texts[-1])
    yield _extract_terms([*texts[:-1], first_chunk])
    for terms, text_idx in (_extract_terms([chunk]) for chunk in remaining_chunks):
        yield terms, text_idx + len(texts) - 1


def _extract_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return negative word hashes followed by 4-grams (which may include word boundaries), and each one's text index."""
    words = Words.of(
        [
            text.decode(errors="replace")
            .casefold()
            .encode()
            .translate(_DELIMITERS_TO_NEWLINES)
            for text in texts
        ]
    )
    is_word_byte = words.data[: words.offsets[-1]] != ord("\n")
    ngram_starts = np.flatnonzero(is_word_byte[1:-1] & is_word_byte[2:])
    terms = np.concatenate(
        [
            words.hashes().view(np.int64) | _SIGN_BIT,
            sliding_byte_windows(words.data, "<u4")[ngram_starts],
        ]
    )
    return terms, np.concatenate(
        [
            offsets_to_run_ids(words.bounds),
            offsets_to_run_ids(np.searchsorted(ngram_starts, words.offsets - 1)),
        ]
    )


def _select_terms(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return all words and toxicity-associated n-grams, sorted, with a per-view mask of the associated terms."""
    group_cols = [f"group_{group_id}" for group_id in range(2 * _NUM_FOLDS)]

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows] for batch in batches for rows in slices(batch["text"])
        ):
            occurrences = _iter_term_occurrences(sub_batch["text"].to_pylist())
            (terms, text_idx), tail_terms = next(occurrences), np.empty(0, np.int64)
            for chunk_terms, _ in occurrences:
                tail_terms = pd.unique(np.append(tail_terms, chunk_terms))
            terms = np.append(terms, tail_terms)
            text_idx = np.append(text_idx, np.full(len(tail_terms), len(sub_batch) - 1))
            term_codes, distinct_terms = pd.factorize(terms)
            term_idx, text_idx = np.divmod(
                count_distinct_keys(term_codes * len(sub_batch) + text_idx)[0],
                len(sub_batch),
            )
            flat_indices = (
                sub_batch["group"].to_numpy()[text_idx] * len(distinct_terms) + term_idx
            )
            doc_freqs = np.bincount(
                flat_indices, minlength=len(group_cols) * len(distinct_terms)
            ).reshape(len(group_cols), -1)
            yield pa.record_batch(
                [distinct_terms, *doc_freqs.astype(np.int32)],
                names=["term", *group_cols],
            )

    grouped_df = sample_df.select(
        "text", (2 * F.col("fold") + F.col("label")).alias("group")
    )
    group_sizes = dict(grouped_df.groupBy("group").count().collect())

    def compute_g_statistic(held_out_fold: int) -> Column:
        clean_groups, toxic_groups = (
            [2 * fold + label for fold in range(_NUM_FOLDS) if fold != held_out_fold]
            for label in (0, 1)
        )
        doc_freqs = [
            F.expr(" + ".join(group_cols[group_id] for group_id in group_ids))
            for group_ids in (clean_groups, toxic_groups)
        ]
        return _g_statistic(
            *doc_freqs,
            *(
                sum(group_sizes.get(group_id, 0) for group_id in group_ids)
                for group_ids in (clean_groups, toxic_groups)
            ),
        )

    view_bitmask = sum(
        (compute_g_statistic(view) >= _LEAST_G).cast("int") * (1 << view)
        for view in range(_NUM_FOLDS + 1)
    )
    has_toxic_support = F.expr(f"{' + '.join(group_cols[1::2])} > 1")
    is_word = F.col("term") < 0
    selected_terms = (
        grouped_df.mapInArrow(
            count_doc_freqs,
            ", ".join(["term long", *(f"{group_col} int" for group_col in group_cols)]),
        )
        .groupBy("term")
        .agg(*(F.sum(group_col).alias(group_col) for group_col in group_cols))
        .where(is_word | has_toxic_support)
        # The explode blocks predicate pushdown, which would duplicate the long expression in the filter.
        .select(
            "term",
            F.explode(
                F.array(F.when(has_toxic_support, view_bitmask).otherwise(0))
            ).alias("views"),
        )
        .where(is_word | (F.col("views") > 0))
        .toArrow()
        .sort_by("term")
    )
    view_bitmask = selected_terms["views"].to_numpy().astype(np.uint8)
    return selected_terms["term"].to_numpy(), np.unpackbits(
        view_bitmask[None], 0, _NUM_FOLDS + 1, "little"
    ).view(bool)


def _g_statistic(
    clean_count: Column, toxic_count: Column, total_clean: int, total_toxic: int
) -> Column:
    """Return the G statistic of a term's 2x2 contingency table, or zero if its lift in toxic texts is too low."""
    if not total_clean or not total_toxic:
        return F.lit(0.0)

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

    cells = sum_xlogx(
        clean_count, toxic_count, total_clean - clean_count, total_toxic - toxic_count
    )
    by_term = sum_xlogx(
        clean_count + toxic_count, total_clean + total_toxic - clean_count - toxic_count
    )
    by_label = total_clean * math.log(total_clean) + total_toxic * math.log(total_toxic)
    overall = (total_clean + total_toxic) * math.log(total_clean + total_toxic)
    has_min_lift = toxic_count * total_clean >= clean_count * (
        _LEAST_LIFT * total_toxic
    )
    return F.when(has_min_lift, 2 * (cells - by_term - by_label + overall)).otherwise(
        0.0
    )


def _compute_idf(docs: DataFrame, terms: SharedArray) -> np.ndarray:
    """Compute smoothed inverse document frequencies. Each task emits one count per term, plus its document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(terms)
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for texts in (
            batch["text"][rows] for batch in batches for rows in slices(batch["text"])
        ):
            np.add.at(doc_freqs, vocabulary.count(texts.to_pylist()).terms, 1)
            doc_freqs[-1] += len(texts)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = docs.select(as_bytes().alias("text")).mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(terms.shape[0] + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _fit_platt_scaling(vote_shares: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to smoothed labels and return the intercept and slope. The slope is never negative."""
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    # Group examples by vote share rounded to three decimals, which makes the fit cheap enough to repeat.
    vote_shares, bin_idx, counts = np.unique(
        vote_shares.round(3), return_inverse=True, return_counts=True
    )
    targets = np.bincount(
        bin_idx,
        np.where(labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)),
    )
    design = np.column_stack([np.ones(len(vote_shares)), vote_shares])
    baseline_params = params = np.array(
        [math.log((num_toxic + 1) / (num_clean + 1)), 0.0]
    )

    def compute_loss(coefficients: np.ndarray) -> float:
        return (
            counts * np.logaddexp(0, design @ coefficients)
            - targets * (design @ coefficients)
        ).sum()

    while True:
        probs = sigmoid(design @ params)
        hessian = (design.T * counts * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - counts * probs))
        next_params = min(
            (params + step / 2**halvings for halvings in range(20)), key=compute_loss
        )
        if compute_loss(next_params) > compute_loss(params) - 1e-9:
            return params if params[1] >= 0 else baseline_params
        params = next_params
