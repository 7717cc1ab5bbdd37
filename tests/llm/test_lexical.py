import math
import random
import re
from collections import Counter

import pytest

from skyledger.llm.lexical import BM25Params, build_index
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_records,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, rows


def tokenize_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(input_rows, items, k, k1=20, b=50):
    docs = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text, *_ in input_rows
        if tokenize_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    total_terms = sum(tf.total() for _, tf in docs)

    def score(query_terms, tf):
        length_norm = 100 - b + b * tf.total() * len(docs) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms & set(tf)
        )

    results = []
    for item_id, text in items:
        query_terms = set(tokenize_terms(text))
        ranked = sorted(
            ((-score(query_terms, tf), i is None, i or 0, i) for i, tf in docs),
            key=lambda row: row[:3],
        )
        results += [
            (item_id, rank, i, -negated_score)
            for rank, (negated_score, *_, i) in enumerate(ranked[:k], 1)
            if negated_score
        ]
    return results


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    ("shares", "scoring"),
    [((0.01, 0.05, 0.3), BM25Params()), ((), BM25Params(12, 100))],
)
def test_ranking_matches_brute_force_across_segments_query_batches_and_stages(
    spark, like_a_cluster, shares, scoring
):
    rng = random.Random(1)
    duplicate_text = generate_prose(rng, 30)
    input_rows = [
        *make_edge_case_records(),
        *(
            (900 - n, duplicate_text if n % 3 == 0 else generate_prose(rng, 60))
            for n in range(240)
        ),
        (None, duplicate_text),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + n, generate_prose(rng, 8)) for n in range(15)),
    ]
    items += [(None, "NO, id"), (50, duplicate_text), (50, duplicate_text)]
    index = build_index(
        with_conflicting_columns(documents(spark, input_rows)), segment_bytes=20_000
    )
    result_df = index.search(
        with_conflicting_columns(make_items_df(spark, items)),
        7,
        scoring,
        shares,
        bundle_items=10,
    )
    assert index.segment_count > 6
    assert_same_rows(
        rows(result_df),
        brute_force(
            input_rows, items, 7, scoring.saturation_tenths, scoring.length_percent
        ),
    )


def test_zero_idf_term_matches_nothing_and_each_stage_uses_one_cogroup(spark):
    input_rows = [(n, "everywhere" + " rare" * (n == 5)) for n in range(600)]
    items = [(1, "everywhere"), (2, "Rare everywhere rare")]
    result_df = build_index(documents(spark, input_rows)).search(
        make_items_df(spark, items), 50
    )
    assert rows(result_df) == brute_force(input_rows, items, 50) and rows(
        result_df, "item_id", "doc_id"
    ) == [(2, 5)]
    assert (
        executed_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("FlatMapCoGroupsInArrow")
        == 3
    )


@pytest.mark.parametrize(
    ("given", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_returns_no_rows_without_indexed_terms_or_queries(spark, given, items):
    assert (
        rows(
            build_index(documents(spark, given)).search(make_items_df(spark, items), 3)
        )
        == []
    )
