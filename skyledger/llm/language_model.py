"""Text scoring with an unpruned n-gram language model trained on the full corpus.

The model is interpolated Kneser-Ney over an additively smoothed unigram model. It is split into as many
bounded-size shards as the corpus needs, each stored as a compact trie file in shared storage. Fitting takes
one pass for the vocabulary and one for the n-grams, which each task pre-aggregates before the shuffle.

For small models, tasks memory-map the shard files and score their texts locally. For larger models, n-grams
are shuffled to the tasks that map their shard, and only per-text sums are returned.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.llm import ngrams
from skyledger.llm.batches import (
    as_bytes,
    limit_arrow_batch_size,
    make_list_array,
    rebatch_by_size,
)
from skyledger.llm.ngram_trie import (
    QUANTISATION_STEPS,
    ShardCounts,
    Trie,
    base_probability,
)
from skyledger.llm.ngrams import Lexicon
from skyledger.llm.words import mix64, count_distinct_keys
from skyledger.sources import files, task_files
from skyledger.workspace import (
    Stored,
    checkpoint,
    new_scratch_path,
    materialize_with_metrics,
)

# Models up to this size fit in each machine's page cache, which is shared by all tasks on that machine.
MAX_MMAP_BYTES = 2 << 30

# Bytes of text a task routes to shards at a time, and the run size (in n-grams) for merging incoming counts.
_BLOCK_BYTES = 16 << 20
_RUN_NGRAMS = 1 << 20
_SUM_DTYPES = {
    "n_tokens": np.int64,
    "n_known": np.int64,
    "base_score": np.float64,
    "lift": np.int64,
}
_SUMS_SCHEMA = "n_tokens long, n_known long, base_score double, lift long"


@dataclass(frozen=True)
class ShardingConfig:
    """Training tokens per shard and the number of frequent words given short codes. Neither affects scores."""

    shard_tokens: int = 3 << 19
    common_words: int = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose shards are stored in ``folder``. ``ngrams`` is the number of n-grams of length ``order``."""

    folder: str
    order: int
    lexicon: Lexicon
    ngrams: int
    size_bytes: int

    def score(
        self, docs: DataFrame, mapped_limit_bytes: int = MAX_MMAP_BYTES
    ) -> DataFrame:
        """Return doc_id, n_tokens, n_known (tokens seen in training), base_score and score for each row.

        Both scores are log10 probabilities of the full text, including its end-of-text token: ``base_score``
        under the unigram model and ``score`` under the n-gram model. A null text or one with no words is scored
        as just the end-of-text token. Texts may be of any length. Every row is returned, including duplicates
        and regardless of its id. Empty input produces empty output.
        """
        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(F.col("doc_id").cast("long"), as_bytes().alias("text"))
        sums = (
            self._in_place(texts)
            if self.size_bytes <= mapped_limit_bytes
            else self._at_the_shards(texts)
        )
        return sums.selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            "base_score",
            f"base_score + lift / {QUANTISATION_STEPS} AS score",
        )

    def _in_place(self, texts: DataFrame) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in rebatch_by_size(batches, _BLOCK_BYTES):
                requests = self._questions(block)
                sums = sum(
                    self._answer(self._trie(shard), grams, text_idx, len(block))
                    for shard, grams, text_idx in requests
                )
                yield _build_sums_batch(
                    {"doc_id": block["doc_id"].combine_chunks()}, sums
                )

        return texts.mapInArrow(score_batches, f"doc_id long, {_SUMS_SCHEMA}")

    def _at_the_shards(self, texts: DataFrame) -> DataFrame:
        """Score texts by shuffling lookups by shard. Any task can map any shard, so AQE can split skewed partitions."""

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in rebatch_by_size(batches, _BLOCK_BYTES):
                row_keys = block["row"].combine_chunks()
                for shard, grams, text_idx in self._questions(block):
                    unique_idx, inverse_idx = np.unique(text_idx, return_inverse=True)
                    request_keys = make_list_array(
                        [0, len(unique_idx)], row_keys.take(unique_idx)
                    )
                    yield pa.record_batch(
                        {
                            "shard": [shard],
                            "grams": [ngrams.pack_ngrams(grams, inverse_idx)],
                            "rows": request_keys,
                        }
                    )

        def score_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_shard, trie = None, None
            for shard, grams, row_keys in (
                request for batch in batches for request in zip(*batch.columns)
            ):
                if current_shard != shard.as_py():
                    current_shard = shard.as_py()
                    trie = self._trie(shard.as_py())
                sums = self._answer(
                    trie, *ngrams.unpack_ngrams(grams.as_buffer()), len(row_keys)
                )
                yield _build_sums_batch({"row": row_keys.values}, sums)

        # Rows with the same id and text have identical sums, so aggregate them together and divide by their count.
        keyed_texts = texts.select(
            F.struct("doc_id", F.xxhash64("text").alias("content")).alias("row"), "text"
        )
        row_key_type = "struct<doc_id: long, content: long>"
        requests = keyed_texts.mapInArrow(
            build_requests, f"shard long, grams binary, rows array<{row_key_type}>"
        )
        sorted_requests = requests.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        partial_sums = sorted_requests.mapInArrow(
            score_requests, f"row {row_key_type}, {_SUMS_SCHEMA}"
        )
        agg_exprs = (
            f"sum({name}) {'/' if name == 'base_score' else 'div'} count(copy) AS {name}"
            for name in _SUM_DTYPES
        )
        return (
            partial_sums.unionByName(
                keyed_texts.select("row", F.lit(True).alias("copy")),
                allowMissingColumns=True,
            )
            .groupBy("row")
            .agg(F.count("copy").alias("copies"), *map(F.expr, agg_exprs))
            .selectExpr("row.doc_id", *_SUM_DTYPES, "explode(sequence(1, copies))")
        )

    def _questions(
        self, block: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Group the block's n-grams by shard, yielding the shard id, its sorted n-grams and their text indices."""
        for shard, grams, text_idx in self.lexicon.by_shard(
            ngrams.iter_token_keys(block["text"]), self.order
        ):
            sort_idx = ngrams.argsort_ngrams(grams)
            yield shard, grams.take(sort_idx, axis=1), text_idx[sort_idx]

    def _trie(self, shard: int) -> Trie:
        return Trie(
            np.frombuffer(task_files.mapped(_shard_path(self.folder, shard)), np.uint64)
        )

    def _answer(
        self, trie: Trie, grams: np.ndarray, text: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Compute the :data:`_SUM_DTYPES` sums per text. Each token is counted in the one n-gram where it is the previous word."""
        lifts, counts = trie.look_up(grams)
        counts += self.lexicon.count_of(grams[0])
        base_log_probs = np.log10(base_probability(counts, self.lexicon))
        # The high-order bits sum exactly, so rounding error does not grow with text length.
        high_part = base_log_probs.astype(np.float32)
        sums = np.array(
            [
                np.bincount(text, weights, num_texts)
                for weights in (None, counts > 0, high_part, lifts)
            ]
        )
        sums[2] += np.bincount(text, base_log_probs - high_part, num_texts)
        return sums


def fit_language_model(
    docs: DataFrame, order: int = 3, sharding: ShardingConfig = ShardingConfig()
) -> LanguageModel:
    """Count all n-grams in the corpus and write the model to shared storage, which must be accessible to Arrow.

    Texts are split on ASCII whitespace with only A-Z lowercased, and an end-of-text token is appended to every
    text, including nulls. With ``N`` tokens and a vocabulary of size ``V``, a token seen ``c`` times has unigram
    probability ``(c + 0.1) / (N + 0.1 * (V + 1))``. Duplicate rows are all counted. If the input is empty, every
    token is out of vocabulary and has probability 1. Words are identified by 62-bit hashes.
    """
    if order < 2:
        raise ValueError("A model with contexts has an order of 2 at least.")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(as_bytes().alias("text"))
    model_dir = new_scratch_path(spark, "language-model")
    vocabulary = _build_vocabulary(texts)
    common_words = (
        vocabulary.parts.orderBy(F.desc("count"), "key")
        .limit(sharding.common_words)
        .toArrow()
    )
    sizes = vocabulary.metrics["total"], vocabulary.count, sharding.shard_tokens
    lexicon = Lexicon(
        common_words["key"].to_numpy(), common_words["count"].to_numpy(), *sizes
    )

    def load_counts(runs: pa.Table) -> ShardCounts:
        return ShardCounts(
            *_merge_ngram_counts(
                map(task_files.mapped, runs["path"].drop_null().to_pylist()), order
            ),
            lexicon,
        )

    def build_shard(runs: pa.Table, global_sums: pa.Table) -> pa.Table:
        sums = _decode_partial_sums(global_sums)
        counts = load_counts(runs)
        key_index = pd.Index(sums[0])
        trie_buffer = counts.trie(lambda keys: sums[1:, key_index.get_indexer(keys)])
        task_files.write_if_absent(
            _shard_path(model_dir, runs["shard"][0].as_py()), trie_buffer.data
        )
        return pa.table({"ngrams": [len(counts)], "size_bytes": [trie_buffer.nbytes]})

    with files.own_folder(spark, f"{model_dir}-counts") as scratch_dir:
        all_shards = spark.range(lexicon.shards).selectExpr(
            "int(id) AS shard", "string(NULL) AS path"
        )
        runs = _partition_by_shard(
            _count_ngrams(texts, lexicon, order, scratch_dir).unionByName(all_shards),
            "shard",
            lexicon,
        )
        global_sums = _partition_by_shard(
            _aggregate_across_shards(runs, load_counts, vocabulary.parts, lexicon),
            "shard",
            lexicon,
        )
        shard_stats = runs.cogroup(global_sums).applyInArrow(
            build_shard, "ngrams long, size_bytes long"
        )
        return LanguageModel(
            model_dir, order, lexicon, *shard_stats.groupBy().sum().first()
        )


def _aggregate_across_shards(
    runs: GroupedData,
    load_counts: Callable[[pa.Table], ShardCounts],
    vocabulary: DataFrame,
    lexicon: Lexicon,
) -> DataFrame:
    """Shuffle partial sums by key, aggregate them, and return the global totals for each ``shard``'s keys."""

    def route_partial_sums(shard_runs: pa.Table) -> pa.Table:
        entries = np.hstack(list(load_counts(shard_runs).partial_sums()))
        owners, index_groups = zip(*ngrams.group_indices(entries[0] % lexicon.shards))
        routing_columns = {
            "owner": np.array(owners, np.int32),
            "shard": pa.repeat(shard_runs["shard"][0], len(index_groups)),
        }
        return pa.table(
            routing_columns
            | {"entries": [entries.T[indices].tobytes() for indices in index_groups]}
        )

    def sum_by_key(partial_sums: pa.Table, word_counts: pa.Table) -> pa.Table:
        entries = _decode_partial_sums(partial_sums)
        combined = np.hstack(
            [
                entries,
                [
                    word_counts["key"],
                    word_counts["count"],
                    np.zeros(len(word_counts), np.int64),
                ],
            ]
        )
        entries[1:] = (
            pd.DataFrame(combined[1:].T)
            .groupby(combined[0])
            .transform("sum")[: entries.shape[1]]
            .T
        )
        end_offsets = np.cumsum(pc.binary_length(partial_sums["entries"]).to_numpy())
        payloads = np.split(np.frombuffer(entries.T.tobytes(), np.uint8), end_offsets)[
            :-1
        ]
        return pa.table(
            {
                "shard": partial_sums["shard"],
                "entries": pa.array(map(np.ndarray.tobytes, payloads), pa.binary()),
            }
        )

    sums_by_owner = _partition_by_shard(
        runs.applyInArrow(route_partial_sums, "owner int, shard int, entries binary"),
        "owner",
        lexicon,
    )
    rare_words = vocabulary.where(
        F.col("count") <= int(lexicon.counts.min(initial=lexicon.total))
    )
    words_by_owner = _partition_by_shard(
        rare_words.withColumn("owner", (F.col("key") % lexicon.shards).cast("int")),
        "owner",
        lexicon,
    )
    return sums_by_owner.cogroup(words_by_owner).applyInArrow(
        sum_by_key, "shard int, entries binary"
    )


def _decode_partial_sums(messages: pa.Table) -> np.ndarray:
    """Decode serialized partial sums into a 3 x N array: one row of keys followed by two rows of values."""
    return (
        np.frombuffer(bytearray().join(messages["entries"].to_pylist()), np.int64)
        .reshape(-1, 3)
        .T
    )


def _partition_by_shard(rows: DataFrame, number: str, lexicon: Lexicon) -> GroupedData:
    return rows.repartitionById(lexicon.shards, number).groupBy(number)


def _shard_path(model_dir: str, shard: int) -> str:
    return f"{model_dir}/{shard // 1000}/{shard}.trie"


def _build_sums_batch(names: dict[str, pa.Array], sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        names
        | {
            name: values.astype(dtype)
            for (name, dtype), values in zip(_SUM_DTYPES.items(), sums)
        }
    )


def _build_vocabulary(texts: DataFrame) -> Stored:
    """Materialize the ``count`` for each token ``key``, with the overall token count as the ``total`` metric."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, 2 * _BLOCK_BYTES):
            keys = np.concatenate(list(ngrams.iter_token_keys(block["text"])))
            yield pa.record_batch(
                list(count_distinct_keys(keys)), names=["key", "count"]
            )

    token_counts = (
        texts.mapInArrow(count_tokens, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    return materialize_with_metrics(
        token_counts, total=F.coalesce(F.sum("count"), F.lit(0))
    )


def _count_ngrams(
    texts: DataFrame, lexicon: Lexicon, order: int, output_dir: str
) -> DataFrame:
    """Write each shard's n-gram counts to run files in ``output_dir`` and return each run's ``shard`` and ``path``.

    A very frequent bigram skews a block towards one shard. Skewed shards are salted by the word preceding
    the bigram to spread the load over several tasks, and only the aggregated counts are merged.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, _BLOCK_BYTES):
            # Tokens average about six bytes, so the threshold is roughly three times a shard's expected load.
            skew_threshold = block["text"].nbytes // 2 // lexicon.shards + 256
            messages = []
            for shard, grams, text_idx in lexicon.by_shard(
                ngrams.iter_token_keys(block["text"]), order
            ):
                grams, counts = ngrams.sum_ngram_counts(grams, np.ones_like(text_idx))
                salt_groups = [(0, slice(None))]
                if len(text_idx) > skew_threshold:
                    salt_groups = ngrams.group_indices(
                        mix64(grams[-2].view(np.uint64)) % min(lexicon.shards, 1024)
                    )
                messages += [
                    (
                        shard,
                        salt,
                        ngrams.pack_ngrams(grams[:, indices], counts[indices]),
                    )
                    for salt, indices in salt_groups
                ]
            yield pa.record_batch(
                list(zip(*messages)), names=["shard", "pile", "grams"]
            )

    def write_run(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[1].as_py()
        messages = (
            message.as_buffer() for batch in batches for message in batch["grams"]
        )
        path = f"{output_dir}/{shard // 1000}/{uuid.uuid4().hex}"
        task_files.write_if_absent(
            path, ngrams.pack_ngrams(*_merge_ngram_counts(messages, order))
        )
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "path": [path]})

    partition_id = ((F.col("shard") + F.col("pile")) % lexicon.shards).cast("int")
    partial_counts = texts.mapInArrow(
        count_batches, "shard long, pile long, grams binary"
    ).withColumn("task", partition_id)
    grouped_counts = partial_counts.repartitionById(lexicon.shards, "task").groupBy(
        "task", "shard"
    )
    return checkpoint(
        grouped_counts.applyInArrow(write_run, "shard int, path string")
    ).rows


def _merge_ngram_counts(
    messages: Iterable[pa.Buffer], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum packed n-gram counts, compacting the buffer whenever it doubles so that duplicates do not accumulate."""

    def merge_runs(
        runs: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(runs) == 1:
            return runs.pop()
        grams = np.hstack(
            [np.empty((order, 0), np.int64), *(grams for grams, _ in runs)]
        )
        counts = np.hstack([np.empty(0, np.int64), *(counts for _, counts in runs)])
        runs.clear()
        return ngrams.sum_ngram_counts(grams, counts)

    runs, remaining_capacity = [], 2 * _RUN_NGRAMS
    for message in messages:
        runs.append(ngrams.unpack_ngrams(message))
        remaining_capacity -= len(runs[-1][1])
        if remaining_capacity < 0:
            runs = [merge_runs(runs)]
            remaining_capacity = max(len(runs[0][1]), _RUN_NGRAMS)
    return merge_runs(runs)
