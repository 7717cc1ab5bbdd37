import base64
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.range_coder import CorruptBlockError, decode_block, encode_block
from skyledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    read_table_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def reference_token_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=600))
def test_arbitrary_token_ids_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.uint32))).tolist() == ids


def test_block_decoding_is_backward_compatible():
    stored_block = base64.b64decode(
        "qRr/BFRLQzFYAgAABQAAAAMAAAAWAAAAVjDWK3icY2BgYGBEw2xAzArE7EAMAAEEABeNZ01K5NMYe/1S1VseNOKUI+7X/BRM/sY0ap60cVR8"
        "7tMXCedUhQ6pCWNetllEp0kcwMWLnM3u/cVI2mv13Xa5LMp8y3m2cKk="
    )
    assert decode_block(stored_block).tolist() == [
        n * n % 7 if n < 300 else n % 5 for n in range(600)
    ]


@pytest.mark.parametrize("distinct", [1, 50_000, 2**32])
def test_large_blocks_round_trip(distinct):
    ids = np.random.default_rng(1).integers(0, distinct, 300_007).astype(np.uint32)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_compresses_sequences_of_each_context_order(order):
    rng = np.random.default_rng(2)
    transitions = rng.integers(0, 32, (32, 32))
    noise = rng.integers(0, 32, 200_000)
    ids = [0, 0]
    for random_id, use_transition in zip(noise, rng.random(len(noise)) < 0.9):
        ids.append(
            transitions[ids[-2] * (order > 1), ids[-1] * (order > 0)]
            if use_transition
            else random_id
        )
    # Without a model, encoding takes 5 bits per ID; the noise alone accounts for 0.93 bits.
    assert 8 * len(encode_block(np.array(ids))) / len(ids) < 1.6


def test_detects_corruption_at_any_offset():
    block = encode_block(np.arange(300) % 17)
    bit_flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupt_block in [b"", block[:-1], *bit_flipped_blocks]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_token_file_index_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    expected = []
    offset = 0
    for doc in sorted(
        read_table_records(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        id_bytes = reference_token_ids(tokenizer, doc["text"])
        expected.append(
            (doc["doc_id"], offset, len(id_bytes) // 4, zlib.crc32(id_bytes))
        )
        offset += len(id_bytes) // 4
    assert_same_rows(rows(queries.token_file_index(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_are_stored_contiguously_in_doc_id_order(
    spark, like_a_cluster, tmp_path, name, by_word
):
    output_path = str(tmp_path / "tokens [1]")
    tokenizer_path = queries.resolve_tokenizer_path(name)
    write_token_files(
        with_conflicting_columns(documents(spark, make_edge_case_records())),
        output_path,
        tokenizer_path,
        1,
        by_word,
        block_ids=10,
    )
    actual = sorted(rows(read_token_files(spark, output_path)), key=lambda row: row[1])
    doc_ids, offsets, lengths, _ = zip(*actual)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, reference_token_ids(reference_tokenizer, text))
        for doc_id, text, _ in make_edge_case_records()
    ]
    assert_same_rows([(row[0], row[3]) for row in actual], expected)


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "tokens"),
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
        1,
    )
    assert rows(read_token_files(spark, str(tmp_path / "tokens"))) == []
