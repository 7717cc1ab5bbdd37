import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import quality, queries, toxicity
from skyledger.llm.labelled import SampleLimits, sample_labelled_docs
from skyledger.llm.words import Words
from tests.llm.corpus import (
    roc_auc,
    documents,
    generate_toxic_text,
    labels,
    make_edge_case_records,
    generate_prose,
    read_table_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, rows

FIT_FUNCTIONS = [quality.fit_quality, toxicity.fit_toxicity]


def make_labeled_records():
    """Generate records in which every fourth text is toxic and uppercase, corresponding to label 1."""
    rng = random.Random(1)
    return [
        (
            100 + n,
            (
                generate_toxic_text(rng, 60).upper()
                if n % 4 == 0
                else generate_prose(rng, 60)
            ),
        )
        for n in range(240)
    ]


def make_labels_df(spark, count=160):
    return labels(spark, [(100 + n, int(n % 4 == 0)) for n in range(count)])


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_classifies_held_out_documents_accurately(
    spark, larger_dir, query, label, folds, fold
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_records(larger_dir, "labels")
    }
    scored = records(query(spark, larger_dir))
    assert len(scored) == len(read_table_records(larger_dir, "documents"))
    for row in scored:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out = [
        (row["score"], true_labels[row["doc_id"]])
        for row in scored
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert roc_auc(held_out) > 0.95
    assert (
        np.mean([(score >= 0.7) == true_label for score, true_label in held_out]) > 0.97
    )
    assert (
        np.mean([(score - true_label) ** 2 for score, true_label in held_out]) < 0.025
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_scores_edge_cases_and_classifies_unseen_documents(spark, fit):
    input_records = make_edge_case_records() + make_labeled_records()
    docs = with_conflicting_columns(documents(spark, input_records))
    scored = rows(
        fit(docs, make_labels_df(spark)).score(docs), "doc_id", "text", "score"
    )
    assert len(scored) == len(input_records) and all(
        0 <= score <= 1 for _, _, score in scored
    )
    assert all(
        (score >= 0.7) == (doc_id % 4 == 0)
        for doc_id, _, score in scored
        if (doc_id or 0) >= 260
    )
    assert len({score for _, text, score in scored if not text}) == 1


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_scores_are_independent_of_partitioning_and_source(spark, fit):
    docs = documents(spark, make_labeled_records())
    repartitioned = docs.repartition(5).withColumn(
        "source", F.col("doc_id").cast("string")
    )
    assert_same_rows(
        *(
            rows(fit(df, make_labels_df(spark)).score(df), "doc_id", "score")
            for df in (docs, repartitioned)
        )
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(
    ("pairs", "expected"), [([], 0.5), ([(101, 0), (102, 0), (103, None)], 0.25)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(
    spark, fit, pairs, expected
):
    docs = documents(spark, make_labeled_records()[:8])
    assert (
        rows(fit(docs, labels(spark, pairs)).score(docs), "score")
        == [(pytest.approx(expected),)] * 8
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_empty_input_returns_no_scores(spark, fit):
    assert (
        rows(
            fit(documents(spark, []), make_labels_df(spark)).score(documents(spark, []))
        )
        == []
    )


def test_sample_respects_limits_and_drops_conflicting_or_invalid_labels(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None), (None, "d")],
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 1), (3, 0), (3, 1), (4, 7), (5, 0), (None, 1), (6, 1)],
    )
    assert sorted(rows(sample_labelled_docs(docs, labels_df, SampleLimits()))) == [
        (1, 1, b"a"),
        (5, 0, b""),
    ]
    docs = documents(spark, make_labeled_records())
    assert (
        sample_labelled_docs(
            docs, make_labels_df(spark), SampleLimits(examples=30)
        ).count()
        == 30
    )
    texts = rows(
        sample_labelled_docs(
            docs, make_labels_df(spark), SampleLimits(text_bytes=10_000)
        ),
        "text",
    )
    assert 9_000 < sum(len(text) for (text,) in texts) <= 10_000


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(2)
    parameters = rng.normal(0, 0.1, (quality.NUM_FEATURES, 4)).astype(np.float32)
    centre = np.zeros(quality.NUM_STATISTICS)
    fm = quality.FactorisationMachine(
        np.array([0.3]), parameters, centre, scale=centre + 1
    )
    offsets, indices, values = fm.entries(
        quality.Features.of([b"Some words, some MORE words", b""], [[1], [2]])
    )
    for logit, start, stop in zip(
        fm.forward(offsets, indices, values)[0], offsets, offsets[1:]
    ):
        weighted_params = [
            parameters[index] * value
            for index, value in zip(indices[start:stop], values[start:stop])
        ]
        interactions = sum(a[1:] @ b[1:] for a, b in combinations(weighted_params, 2))
        assert logit == pytest.approx(
            0.3 + sum(row[0] for row in weighted_params) + interactions, abs=1e-4
        )


def test_quality_score_matches_reference_implementation(spark):
    input_records = make_labeled_records()
    model = quality.fit_quality(documents(spark, input_records), make_labels_df(spark))
    fm = model.machine
    statistics_offset = quality.NUM_FEATURES - quality.NUM_STATISTICS
    for text, score in rows(
        model.score(documents(spark, input_records[-4:])), "text", "score"
    ):
        hashes = (
            int(Words.of([word.encode()]).hashes()[0]) for word in text.lower().split()
        )
        word_features = {
            bucket: math.log1p(n)
            for bucket, n in Counter(h % quality.WORD_BUCKETS for h in hashes).items()
        }
        (statistics,) = quality.Features.of([text.encode()], [[]]).statistics
        values = dict(
            enumerate(
                np.clip((statistics - fm.centre) / fm.scale, -5, 5), statistics_offset
            )
        )
        values |= {
            bucket: value / math.hypot(*word_features.values())
            for bucket, value in word_features.items()
        }
        weighted_params = [
            fm.parameters[feature].astype(float) * value
            for feature, value in values.items()
        ]
        logit = (
            fm.bias[0]
            + sum(row[0] for row in weighted_params)
            + sum(a[1:] @ b[1:] for a, b in combinations(weighted_params, 2))
        )
        assert math.log(score / (1 - score)) == pytest.approx(logit, abs=1e-3)


def test_learns_interactions_between_words_and_metadata(spark):
    """Neither the word nor the language predicts the label on its own."""
    input_records = [(n, f"{'yes' if n % 2 else 'nay'} {n:03}") for n in range(400)]
    docs = documents(spark, input_records).withColumn(
        "lang", F.expr("IF(doc_id % 4 < 2, 'en', NULL)")
    )
    true_labels = {n: int((n % 2 == 1) == (n % 4 < 2)) for n in range(400)}
    model = quality.fit_quality(
        docs, labels(spark, list(true_labels.items())[:300]), metadata=["lang"]
    )
    held_out = rows(model.score(docs.filter("doc_id >= 300")), "doc_id", "score")
    assert roc_auc([(score, true_labels[n]) for n, score in held_out]) > 0.95


def test_quality_features_are_independent_of_chunking(monkeypatch):
    texts = [
        b"short one",
        b"",
        (
            generate_prose(random.Random(2), 300)
            + " " * 40
            + "X" * 30
            + " One two, é! " * 9
        ).encode(),
    ]
    unchunked = quality.Features.of(texts, [[7]] * 3)
    monkeypatch.setattr(
        quality, "cut_between_words", re.compile(rb"(?s).{1,9}\S*").findall
    )
    chunked = quality.Features.of(texts, [[7]] * 3)
    assert all(map(np.array_equal, vars(unchunked).values(), vars(chunked).values()))


def test_quality_features_have_bounded_peak_memory_on_long_text():
    text = (
        np.random.default_rng(1)
        .choice(np.frombuffer(b"abcdefghijklmnopqrstuvwx    ", np.uint8), 16 << 20)
        .tobytes()
    )
    tracemalloc.start()
    try:
        quality.Features.of([text], [[]])
        assert tracemalloc.get_traced_memory()[1] < 6 * len(text)
    finally:
        tracemalloc.stop()


def test_toxicity_neighbours_and_scores_match_reference_implementation(spark):
    input_records = [
        *make_labeled_records(),
        (
            1,
            "filler words " * 100_000
            + "grobniks "
            + "more filler " * 50_000
            + "zarfwit",
        ),
    ]
    model = toxicity.fit_toxicity(
        documents(spark, input_records), make_labels_df(spark), neighbours=200
    )

    def count_terms(text):
        words = re.findall("[a-z]+", text.lower())
        return Counter(
            [
                *zip(words),
                *(
                    f" {word} "[start : start + 4]
                    for word in words
                    for start in range(len(word) - 1)
                ),
            ]
        )

    term_counts = {doc_id: count_terms(text) for doc_id, text in input_records}
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    toxic_freq, clean_freq = (
        Counter(
            t
            for i in range(100, 260)
            if bool(i % 4) == is_clean
            for t in term_counts[i]
        )
        for is_clean in (0, 1)
    )

    def is_toxic_term(term):
        rate = (toxic_freq[term] + clean_freq[term]) / 160
        cells = [
            (toxic_freq[term], 40 * rate),
            (40 - toxic_freq[term], 40 * (1 - rate)),
        ]
        cells += [
            (clean_freq[term], 120 * rate),
            (120 - clean_freq[term], 120 * (1 - rate)),
        ]
        return (
            3 * toxic_freq[term] >= 8 * clean_freq[term]
            and 2 * sum(n * math.log(n / expected) for n, expected in cells if n)
            >= 10.83
        )

    boosts = {term: 1 for term in toxic_freq + clean_freq if isinstance(term, tuple)}
    boosts |= dict.fromkeys(filter(is_toxic_term, toxic_freq), toxicity.EMPHASIS)
    idf = {
        term: boosts[term]
        * (1 + math.log((1 + len(input_records)) / (1 + doc_freq[term])))
        for term in boosts
    }
    vectors = {
        i: np.array(
            [
                (1 + math.log(term_counts[i][t])) * idf[t] if term_counts[i][t] else 0
                for t in idf
            ]
        )
        for i in term_counts
    }
    vectors = {
        i: vector / (np.linalg.norm(vector) or 1) for i, vector in vectors.items()
    }
    for doc_id, score, evidence in rows(
        model.score(documents(spark, input_records)), "doc_id", "score", "evidence"
    ):
        expected_cosines = {
            i: cosine
            for i in range(100, 260)
            if (cosine := vectors[doc_id] @ vectors[i])
        }
        assert expected_cosines and {
            neighbour["doc_id"]: neighbour["cosine"] for neighbour in evidence
        } == pytest.approx(expected_cosines)
        votes = {i: cosine**model.vote.power for i, cosine in expected_cosines.items()}
        toxic_share = sum(votes[i] for i in votes if i % 4 == 0) / (
            model.vote.standing + sum(votes.values())
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-model.vote.intercept - model.vote.slope * toxic_share))
        )


def test_cross_validation_does_not_leak_labels(spark):
    """Labels unrelated to the texts must be predicted no better than chance, so no example may be its own neighbour."""
    rng = random.Random(5)
    docs = documents(spark, [(n, generate_prose(rng, 60)) for n in range(200)])
    assert toxicity.fit_toxicity(
        docs, labels(spark, [(n, n % 2) for n in range(200)])
    ).loss > 0.95 * math.log(2)


def test_drops_toxic_documents_and_reports_labelled_neighbours_as_evidence(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_labeled_records(), (1, None), (None, "")])
    )
    model = toxicity.fit_toxicity(docs, make_labels_df(spark), neighbours=5)
    (evidence,) = rows(model.score(docs.filter("doc_id = 300")), "evidence")[0]
    assert len(evidence) == 5 and all(
        neighbour["doc_id"] in range(100, 260, 4) and neighbour["label"]
        for neighbour in evidence
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        rows(filtered_df, "doc_id"),
        [(1,), (None,), *((i,) for i, _ in make_labeled_records() if i % 4)],
    )
