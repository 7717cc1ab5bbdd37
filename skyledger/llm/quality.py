"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Each feature has a linear weight and a latent vector, and the interaction of two features is the inner product of
their vectors (Rendle, "Factorization Machines", 2010). The sum over all pairs equals half of (square of the sum
minus sum of the squares), so scoring a document is linear in its number of features.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    as_bytes,
    cut_between_words,
    make_list_array,
    apply_text_udf,
    make_struct_array,
)
from skyledger.llm.labelled import SampleLimits, sample_labelled_docs, sigmoid
from skyledger.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    count_distinct_keys,
)

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10

# Byte classes whose proportions are used as features. The remaining ASCII symbols and controls form one extra class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    bytes(range(128, 256)),
]
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (n for n, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)

NUM_STATISTICS = 3 * _NUM_BYTE_CLASSES + 7
_NUM_HASHED_FEATURES = WORD_BUCKETS + METADATA_BUCKETS
NUM_FEATURES = _NUM_HASHED_FEATURES + NUM_STATISTICS

_BATCH_ROWS, _LEAST_STEPS, _EPOCHS = 128, 400, 4
_LEARNING_RATE = 0.1
_PENALTY = 1e-3
_SPARSE_PENALTY = 2e-2
_MAX_Z_SCORE = 5


@dataclass(frozen=True)
class Features:
    """Sparse hashed features in CSR format (row offsets in ``bounds``) and dense ``statistics``, a row per document."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    statistics: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], metadata: Sequence[Sequence[int]]
    ) -> "Features":
        """Extract features from full texts and their metadata hashes. Only the last text may be long."""
        text_counts = _Tally.of(texts)
        metadata_keys = (
            WORD_BUCKETS
            + np.array(metadata, np.int64).reshape(len(texts), -1) % METADATA_BUCKETS
        )
        metadata_keys += np.arange(len(texts))[:, None] * _NUM_HASHED_FEATURES
        keys, counts = _merge_counts(
            (text_counts.buckets, text_counts.counts),
            count_distinct_keys(metadata_keys.ravel()),
        )
        row_ids, buckets = np.divmod(keys, _NUM_HASHED_FEATURES)
        is_word = buckets < WORD_BUCKETS
        values = np.log1p(counts)
        norms = np.sqrt(np.bincount(row_ids, is_word * values**2, len(texts)))
        values = np.where(
            is_word, values / np.maximum(norms, 1e-9)[row_ids], 1.0
        ).astype(np.float32)
        offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
        return cls(offsets, buckets.astype(np.int32), values, text_counts.statistics())

    def take(self, rows: np.ndarray) -> "Features":
        """Return the features of the documents at the given row indices."""
        sizes = np.diff(self.bounds)[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return Features(
            sizes_to_offsets(sizes),
            self.buckets[indices],
            self.values[indices],
            self.statistics[rows],
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Each row of ``parameters`` holds a feature's weight and latent vector. Statistics are standardised before use."""

    bias: np.ndarray
    parameters: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def entries(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Combine the statistics and hashed features into CSR row offsets, feature ids and values."""
        num_rows = len(features.statistics)
        sizes = np.diff(features.bounds)
        offsets = sizes_to_offsets(sizes + NUM_STATISTICS)
        feature_ids = np.empty(offsets[-1], np.int64)
        values = np.empty(offsets[-1], np.float32)
        dense_idx = concat_ranges(offsets[:-1], np.full(num_rows, NUM_STATISTICS))
        hashed_idx = concat_ranges(offsets[:-1] + NUM_STATISTICS, sizes)
        z_scores = np.clip(
            (features.statistics - self.centre) / self.scale,
            -_MAX_Z_SCORE,
            _MAX_Z_SCORE,
        )
        feature_ids[dense_idx], values[dense_idx] = (
            np.tile(np.arange(NUM_FEATURES - NUM_STATISTICS, NUM_FEATURES), num_rows),
            z_scores.ravel(),
        )
        feature_ids[hashed_idx], values[hashed_idx] = features.buckets, features.values
        return offsets, feature_ids, values

    def forward(
        self, offsets: np.ndarray, feature_ids: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the logits, the parameters scaled by feature value, and their per-document sums."""
        terms = self.parameters.take(feature_ids, axis=0) * values[:, None]
        sums = np.add.reduceat(terms, offsets[:-1])
        sum_of_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), offsets[:-1]
        )
        return (
            self.bias
            + sums[:, 0]
            + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2,
            terms,
            sums,
        )

    @classmethod
    def fit(
        cls, features: Features, labels: np.ndarray, rank: int
    ) -> "FactorisationMachine":
        """Minimise the L2-regularised logistic loss with AdaGrad, using a fixed seed."""
        rng = np.random.default_rng(0)
        bias = np.array([np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))])
        parameters = np.zeros((NUM_FEATURES, rank + 1), np.float32)
        if len(np.unique(labels)) < 2:
            return cls(
                bias, parameters, np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS)
            )
        parameters[:, 1:] = rng.normal(0, 0.01, (NUM_FEATURES, rank))
        model = cls(
            bias,
            parameters,
            features.statistics.mean(axis=0),
            features.statistics.std(axis=0) + 0.02,
        )

        l2_penalty = np.where(
            np.arange(NUM_FEATURES) < NUM_FEATURES - NUM_STATISTICS,
            _SPARSE_PENALTY,
            _PENALTY,
        )[:, None]
        grad_sq_sum = np.full(parameters.shape, 1e-3)
        bias_grad_sq_sum = 1e-3
        for _ in range(max(_LEAST_STEPS, _EPOCHS * len(labels) // _BATCH_ROWS)):
            rows = rng.choice(len(labels), min(_BATCH_ROWS, len(labels)), replace=False)
            offsets, feature_ids, values = model.entries(features.take(rows))
            logits, terms, sums = model.forward(offsets, feature_ids, values)
            errors = (sigmoid(logits) - labels[rows]) / len(rows)
            row_ids = offsets_to_run_ids(offsets)
            partials = sums[row_ids] - terms
            partials[:, 0] = 1
            partials = (partials * (errors[row_ids] * values)[:, None]).T
            gradient = np.stack(
                [
                    np.bincount(feature_ids, partial, NUM_FEATURES)
                    for partial in partials
                ],
                axis=1,
            )
            gradient += l2_penalty * parameters
            grad_sq_sum += gradient**2
            bias_grad_sq_sum += errors.sum() ** 2
            parameters -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
            bias -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)
        return model


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the SQL expressions that supply its categorical features."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of label 1.

        Each row is scored independently on its full text, without a shuffle. A null text is treated as empty,
        so it contributes only its statistics, and null metadata is treated as its own category. Very long texts
        are processed in chunks, which does not affect the result. Empty input returns no rows.
        """
        machine = self.machine

        def predict_proba(texts: list[bytes], metadata: list[list[int]]) -> pa.Array:
            return pa.array(
                sigmoid(
                    machine.forward(*machine.entries(Features.of(texts, metadata)))[0]
                )
            )

        return docs.withColumn(
            "score",
            apply_text_udf(
                lambda: predict_proba,
                "double",
                as_bytes(),
                _hash_metadata(self.metadata),
            ),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 7,
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit on a :func:`sample_labelled_docs` sample limited by ``bound``, extracting features on the executors.

    With no labels or only one class, every score is the smoothed proportion of label 1. Training is
    deterministic for a given sample.
    """

    def extract_features(
        texts: list[bytes], metadata_hashes: list[list[int]]
    ) -> pa.Array:
        batch_features = Features.of(texts, metadata_hashes)
        return make_struct_array(
            buckets=make_list_array(batch_features.bounds, batch_features.buckets),
            values=make_list_array(batch_features.bounds, batch_features.values),
            statistics=make_list_array(
                np.arange(len(texts) + 1) * NUM_STATISTICS,
                batch_features.statistics.ravel(),
            ),
        )

    schema = "buckets array<int>, values array<float>, statistics array<double>"
    features_col = apply_text_udf(
        lambda: extract_features, schema, F.col("text"), F.col("tags")
    )
    sample = sample_labelled_docs(
        docs, labels, bound, _hash_metadata(metadata).alias("tags")
    )
    table = (
        sample.select("doc_id", "label", features_col.alias("found"))
        .select("doc_id", "label", "found.*")
        .toArrow()
    )
    table = table.sort_by("doc_id")
    buckets, values, statistics = (
        pc.list_flatten(table[name]).to_numpy() for name in table.column_names[2:]
    )
    offsets = sizes_to_offsets(pc.list_value_length(table["buckets"]).to_numpy())
    features = Features(
        offsets, buckets, values, statistics.reshape(-1, NUM_STATISTICS)
    )
    return QualityModel(
        FactorisationMachine.fit(features, table["label"].to_numpy(), rank),
        tuple(metadata),
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(expression), F.expr(expression).cast("string"))
        for expression in metadata
    )
    return F.array(*hashes).cast("array<long>")


@dataclass(frozen=True)
class _Tally:
    """Raw counts for a batch of texts.

    Each row of ``sums`` holds a text's byte-class counts for all bytes, word-initial bytes and word-final bytes,
    followed by its word count, total word length, and short and long word counts. ``buckets`` (with frequencies
    in ``counts``), distinct ``words`` and distinct word trigrams (``triples``) are sorted keys prefixed by text index.
    """

    sums: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    words: np.ndarray
    triples: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "_Tally":
        """Compute the counts. A long last text is processed in chunks, keeping only each chunk's distinct keys."""
        chunks = cls._parts(texts)
        first = next(chunks)
        sums = first.sums
        buckets = (first.buckets, first.counts)
        words = [first.words]
        trigrams = [first.triples]
        for chunk in chunks:
            sums[-1] += chunk.sums[0]
            buckets = _merge_counts(buckets, (chunk.buckets, chunk.counts))
            words.append(chunk.words)
            trigrams.append(chunk.triples)
        return (
            cls(sums, *buckets, _union_keys(words), _union_keys(trigrams))
            if len(words) > 1
            else first
        )

    @classmethod
    def _parts(cls, texts: Sequence[bytes]) -> Iterator["_Tally"]:
        first, *rest = cut_between_words(texts[-1])
        window = np.empty(0, np.uint64)
        window_row_ids = np.empty(0, np.int64)
        for chunk in [[*texts[:-1], first], *zip(rest)]:
            words = Words.of([text.lower() for text in chunk])
            hashes = words.hashes()
            row_ids = offsets_to_run_ids(words.bounds) + len(texts) - len(chunk)
            # Carry over the previous two words to include trigrams that span a chunk boundary.
            window = np.append(window[-2:], hashes)
            window_row_ids = np.append(window_row_ids[-2:], row_ids)
            same_text = window_row_ids[2:] == window_row_ids[:-2]
            trigrams = (
                (window[:-2] * GOLDEN_RATIO_64 + window[1:-1]) * GOLDEN_RATIO_64
                + window[2:]
            )[same_text]
            yield cls(
                _compute_text_counts(chunk, words),
                *count_distinct_keys(
                    row_ids * _NUM_HASHED_FEATURES
                    + (hashes % WORD_BUCKETS).view(np.int64)
                ),
                words=_union_keys([row_ids << 32 | (hashes >> 32).view(np.int64)]),
                triples=_union_keys(
                    [
                        window_row_ids[2:][same_text] << 32
                        | (trigrams >> 32).view(np.int64)
                    ]
                ),
            )

    def statistics(self) -> np.ndarray:
        """Return square-rooted byte-class proportions, followed by length and repetition metrics."""
        *class_counts, totals = np.split(
            self.sums,
            [_NUM_BYTE_CLASSES, 2 * _NUM_BYTE_CLASSES, 3 * _NUM_BYTE_CLASSES],
            axis=1,
        )
        proportions = [
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            for counts in class_counts
        ]
        num_words, total_length, num_short, num_long = totals.T
        key_bounds = np.arange(len(num_words) + 1) << 32
        divisor = np.maximum(num_words, 1)
        distinct_words, distinct_trigrams = (
            np.diff(np.searchsorted(keys, key_bounds))
            for keys in (self.words, self.triples)
        )
        metrics = [
            np.log1p(num_words),
            1 / np.sqrt(1 + num_words),
            np.log1p(total_length / divisor),
            num_short / divisor,
            np.sqrt(num_long / divisor),
            np.sqrt((num_words - distinct_words) / divisor),
            np.sqrt((np.maximum(num_words - 2, 0) - distinct_trigrams) / divisor),
        ]
        return np.column_stack([*map(np.sqrt, proportions), *metrics])


def _compute_text_counts(texts: Sequence[bytes], words: Words) -> np.ndarray:
    num_rows = len(texts)
    row_ids = offsets_to_run_ids(words.bounds)
    lengths = words.ends - words.starts
    byte_classes = np.frombuffer(
        b"\n".join([b"", *texts, b""]).translate(_BYTE_TO_CLASS), np.uint8
    )
    class_counts = [
        np.array(
            [
                np.bincount(byte_classes[a : b - 1], minlength=_NUM_BYTE_CLASSES)
                for a, b in pairwise(words.offsets)
            ]
        )
    ]
    for positions in (words.starts, words.ends - 1):
        class_counts.append(
            np.bincount(
                row_ids * _NUM_BYTE_CLASSES + byte_classes[positions],
                minlength=num_rows * _NUM_BYTE_CLASSES,
            ).reshape(num_rows, _NUM_BYTE_CLASSES)
        )
    word_totals = (
        np.bincount(row_ids, values, num_rows)
        for values in (lengths, lengths <= 3, lengths > 20)
    )
    return np.column_stack([*class_counts, np.diff(words.bounds), *word_totals]).astype(
        np.int64
    )


def _merge_counts(
    *key_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (keys, counts) pairs, summing the counts for each key."""
    keys, counts = map(np.concatenate, zip(*key_counts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _union_keys(key_arrays: list[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct keys. Clears the input list to free its memory early."""
    keys = np.concatenate(key_arrays)
    key_arrays.clear()
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
