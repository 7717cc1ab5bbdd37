import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import language_model, ngrams, queries
from skyledger.llm.elias_fano import EliasFano, BitPackedArray
from skyledger.llm.language_model import ShardingConfig, fit_language_model
from skyledger.llm.ngram_trie import QUANTISATION_STEPS
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    generate_prose,
    read_table_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, rows

parametrize_lookup_strategy = pytest.mark.parametrize(
    "limit", [1 << 30, -1], ids=["in place", "routed"]
)


class ReferenceKneserNeyModel:
    """Dictionary-based interpolated Kneser-Ney model. ``None`` is both the start padding and the end-of-text token."""

    def __init__(self, texts, order):
        self.order, self.levels = order, []
        self.words = Counter(gram[-1] for text in texts for gram in self.grams(text))
        self.scale = self.words.total() + 0.1 * (len(self.words) + 1)
        counts = Counter(gram for text in texts for gram in self.grams(text))
        for _ in range(order - 1):
            contexts, count_of_counts = defaultdict(dict), Counter(counts.values())
            for gram, count in counts.items():
                contexts[gram[:-1]][gram[-1]] = count
            discount = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 2 * count_of_counts[2] + 3
            )
            self.levels.insert(
                0,
                (
                    {
                        key: (successors, sum(successors.values()))
                        for key, successors in contexts.items()
                    },
                    discount,
                ),
            )
            counts = Counter(gram[1:] for gram in counts)

    def grams(self, text):
        tokens = (
            [None] * (self.order - 1) + (text or "").encode().lower().split() + [None]
        )
        return zip(*(tokens[start:] for start in range(self.order)))

    def probability(self, gram):
        """Return the unigram probability, the conditional probability, and their log ratio in quantisation steps."""
        unigram_prob = probability = (self.words[gram[-1]] + 0.1) / self.scale
        steps = 0
        for length, (contexts, discount) in enumerate(self.levels, 1):
            if gram[-1 - length : -1] in contexts:
                successors, total = contexts[gram[-1 - length : -1]]
                backoff = discount * len(successors) / total
                probability = (
                    max(successors.get(gram[-1], 0) - discount, 0) / total
                    + backoff * probability
                )
                if gram[-1] in successors:
                    steps = round(
                        QUANTISATION_STEPS * math.log10(probability / unigram_prob)
                    )
                else:
                    steps += round(QUANTISATION_STEPS * math.log10(backoff))
        return unigram_prob, probability, steps

    def score(self, text):
        grams = list(self.grams(text))
        unigram_probs, exact_probs, steps = zip(*map(self.probability, grams))
        base_score = math.fsum(map(math.log10, unigram_probs))
        score = base_score + sum(steps) / QUANTISATION_STEPS
        assert (
            abs(score - math.fsum(map(math.log10, exact_probs)))
            <= len(grams) * (self.order - 1) / 2 / QUANTISATION_STEPS
        )
        return (
            len(grams),
            sum(gram[-1] in self.words for gram in grams),
            base_score,
            score,
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**62)),
    st.lists(st.integers(0, 2**62)),
)
def test_compressed_sequences_support_random_access_and_successor_queries(
    values, extra_probes
):
    signed = np.array(values, np.int64) - 150
    assert (
        BitPackedArray(BitPackedArray.encode(signed))[np.arange(len(values))].tolist()
        == signed.tolist()
    )
    sorted_values = np.array(sorted(values), np.int64)
    sequence = EliasFano(EliasFano.encode(sorted_values))
    probes = np.array([*values, *extra_probes, *range(302)], np.int64)
    assert sequence[np.arange(len(sequence))].tolist() == sorted(values)
    assert (
        sequence.with_next(np.arange(len(sequence) - 1))[1].tolist()
        == sorted(values)[1:]
    )
    positions, is_match = sequence.successor(probes)
    assert positions.tolist() == np.searchsorted(sorted_values, probes).tolist()
    assert is_match.tolist() == np.isin(probes, sorted_values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 100_000 << 10, 100_000))
    assert 8 * EliasFano.encode(values).nbytes / len(values) < 12.1


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            *[st.integers(0, 2) | st.integers(0, 2**30) | st.integers(2**62, 2**63 - 1)]
            * 4
        )
    )
)
def test_summed_ngram_counts_round_trip_through_packing(input_ngrams):
    grams, counts = ngrams.sum_ngram_counts(
        np.array(input_ngrams, np.int64).reshape(-1, 4).T,
        np.full(len(input_ngrams), 2**40),
    )
    grams, counts = ngrams.unpack_ngrams(ngrams.pack_ngrams(grams, counts))
    assert list(zip(map(tuple, grams.T.tolist()), (counts >> 40).tolist())) == sorted(
        Counter(input_ngrams).items()
    )


def test_high_frequency_word_does_not_skew_shards():
    rng = np.random.default_rng(2)
    keys = ngrams.RARE_FLAG + np.where(
        np.arange(300_000) % 3 == 0, 1, rng.integers(2, 20_000, 300_000)
    )
    distinct_keys, counts = np.unique(keys, return_counts=True)
    lexicon = ngrams.Lexicon(
        distinct_keys[:100],
        counts[:100],
        len(keys),
        len(distinct_keys),
        shard_tokens=10_000,
    )
    assert max(len(text) for _, _, text in lexicon.by_shard([keys], 3)) < 12_000


def test_query_matches_reference_kneser_ney_and_beats_unigram_baseline_on_held_out_docs(
    spark, sample_dir
):
    docs = read_table_records(sample_dir, "documents")
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0
    }
    reference = ReferenceKneserNeyModel(
        [doc["text"] for doc in docs if doc["doc_id"] not in held_out_ids], 3
    )
    actual = records(queries.language_model_scores(spark, sample_dir))
    scores = [
        tuple(
            row[name]
            for name in ("doc_id", "n_tokens", "n_known", "base_score", "score")
        )
        for row in actual
    ]
    assert_same_rows(
        scores, [(doc["doc_id"], *reference.score(doc["text"])) for doc in docs]
    )
    assert {row["doc_id"] for row in actual if row["held_out"]} == held_out_ids
    assert {row["train_tokens"] for row in actual} == {reference.words.total()}
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )


@pytest.mark.parametrize("order", [2, 4])
def test_sharded_model_matches_reference_on_edge_cases_with_both_lookup_strategies(
    spark, like_a_cluster, monkeypatch, order
):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 10_000)
    monkeypatch.setattr(language_model, "_RUN_NGRAMS", 500)
    rng = random.Random(order)
    skewed_text = " ".join(f"w{i} of the" for i in range(5_000))
    train_rows = [
        *make_edge_case_records(),
        (50, skewed_text),
        (51, "two words " * 60_000),
        *((n, generate_prose(rng, 80)) for n in range(60)),
    ]
    eval_rows = [
        *train_rows,
        *((100 + n, generate_prose(rng, 40) + " unseen") for n in range(20)),
    ]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, train_rows)),
        order,
        ShardingConfig(15_000, common_words=12),
    )
    reference = ReferenceKneserNeyModel([text for _, text, *_ in train_rows], order)
    expected = [(doc_id, *reference.score(text)) for doc_id, text, *_ in eval_rows]
    for limit in (model.size_bytes, model.size_bytes - 1):
        assert_same_rows(
            rows(
                model.score(
                    with_conflicting_columns(documents(spark, eval_rows)), limit
                )
            ),
            expected,
        )
    assert model.ngrams == sum(
        len(successors) for successors, _ in reference.levels[-1][0].values()
    )
    assert model.size_bytes == sum(
        path.stat().st_size
        for path in Path(model.folder[len("file:") :]).rglob("*.trie")
    )


def test_conditional_probabilities_sum_to_one():
    rng = random.Random(3)
    reference = ReferenceKneserNeyModel([generate_prose(rng, 50) for _ in range(30)], 3)
    for context in [
        *list(reference.levels[-1][0])[:5],
        (b"unseen", b"the"),
        (b"the", b"unseen"),
    ]:
        assert sum(
            reference.probability((*context, word))[1]
            for word in [*reference.words, b"unseen"]
        ) == pytest.approx(1)


@parametrize_lookup_strategy
def test_empty_tables(spark, limit):
    model = fit_language_model(documents(spark, []))
    assert rows(model.score(documents(spark, []), limit)) == []
    assert rows(model.score(documents(spark, [(1, "two words")]), limit)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
