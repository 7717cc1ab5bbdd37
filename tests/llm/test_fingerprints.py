import base64
import hashlib
import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from skyledger.llm.fingerprints import (
    compare_texts,
    fingerprint,
    fingerprint_similarity,
    update_fingerprint,
    with_fingerprint,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows


def sorted_paragraphs(text):
    return tuple(sorted(line for line in (text or "").split("\n") if line))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    variants = [
        "a b\nc",
        "c\n\na b\n",
        "a b\nc\nc",
        "a\nb c",
        "a  b\nc",
        "b a\nc",
        "x\n" * 65_536,
        "x\n" * 131_072,
    ]
    records = [*make_edge_case_records(), *((100, text) for text in variants)]
    result = rows(
        with_fingerprint(with_conflicting_columns(documents(spark, records))),
        "text",
        "fingerprint",
    )
    pairs = {(sorted_paragraphs(text), encoded) for text, encoded in result}
    assert len(result) == len(records)
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({encoded for _, encoded in pairs})
    )
    assert not any(base64.b64decode(dict(result)[None]))


def test_incremental_update_matches_full_recomputation(spark):
    rng = random.Random(1)
    cases = [
        tuple(
            "\n".join(generate_prose(rng, 12) for _ in range(rng.randrange(4)))
            for _ in range(3)
        )
        for _ in range(40)
    ]
    cases += [(None, None, None), (None, "new", None)]
    edits_df = spark.createDataFrame(cases, "stays string, new string, old string")
    before, after = (
        fingerprint(F.concat_ws("\n", *columns))
        for columns in (["old", "stays"], ["stays", "new"])
    )
    result = rows(
        edits_df.select(
            update_fingerprint(before, F.col("new"), F.col("old")).alias("a"),
            after.alias("b"),
        )
    )
    assert len(result) == 42 and all(
        updated == recomputed for updated, recomputed in result
    )


def test_similarity_estimates_text_overlap(spark):
    rng = random.Random(2)
    words = split_words(generate_prose(rng, 900))
    other_words = split_words(generate_prose(rng, 900))
    cases = [
        (
            prefix_len / 900,
            " ".join(words),
            " ".join(words[:prefix_len] + other_words[prefix_len:]),
        )
        for prefix_len in range(0, 901, 150)
    ]
    texts_df = spark.createDataFrame(
        [*cases, (1.0, None, ""), (0.0, None, "word")],
        "share double, a string, b string",
    )
    compared_df = texts_df.select(
        "share", compare_texts(F.col("a"), b=F.col("b")).alias("both")
    ).select("share", "both.*")
    recomputed_col = fingerprint_similarity(
        F.col("fingerprint"), F.col("b_fingerprint")
    ).alias("again")
    for overlap, similarity, recomputed in rows(
        compared_df.select("share", "near_b", recomputed_col)
    ):
        assert similarity == recomputed and 0 <= similarity <= 1
        assert similarity == pytest.approx(overlap, abs=0.15) and (similarity == 1) == (
            overlap == 1
        )


def test_identity_lanes_sum_paragraph_digests_and_similarity_is_cosine(spark):
    repeated = "one line of text\n" * 70_000
    texts = [repeated + "end", repeated[: len(repeated) // 2] + "another end"]
    compared_df = spark.createDataFrame([texts], "a string, b string").select(
        compare_texts(F.col("a"), b=F.col("b")).alias("both")
    )
    ((*fingerprints, similarity),), sketches = rows(compared_df.select("both.*")), []
    for text, lanes in zip(
        texts,
        (struct.unpack("<32I512i", base64.b64decode(value)) for value in fingerprints),
    ):
        digests = [
            struct.unpack("<32I", hashlib.shake_128(line.encode()).digest(128))
            for line in sorted_paragraphs(text)
        ]
        assert lanes[:32] == tuple(sum(lane) % 2**32 for lane in zip(*digests))
        sketches.append(lanes[32:])
    cosine = (
        sum(a * b for a, b in zip(*sketches))
        / math.hypot(*sketches[0])
        / math.hypot(*sketches[1])
    )
    assert similarity == pytest.approx(cosine) and similarity > 0.99


def test_empty_input_returns_no_fingerprints(spark):
    assert rows(with_fingerprint(documents(spark, []))) == []
