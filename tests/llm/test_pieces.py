from pathlib import Path
from unittest.mock import patch

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from skyledger.llm import normaliser, pieces, queries
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    read_table_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

TEXT_STRATEGY = st.lists(
    st.text()
    | st.text(" ▁\r\nab=-.e東")
    | st.sampled_from(["the", "ing", "    ", "ation"])
).map("".join)


def load_tokenizers(path):
    return pieces.Transducer(
        pieces.PieceModel.read(path)
    ), sentencepiece.SentencePieceProcessor(model_file=path)


def write_modified_model(path, output_dir, modify_model):
    model = model_format.ModelProto.FromString(Path(path).read_bytes())
    modify_model(model)
    (output_dir / "altered.model").write_bytes(model.SerializeToString())
    return str(output_dir / "altered.model")


@pytest.fixture(scope="module")
def path():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def both(path):
    return load_tokenizers(path)


@pytest.fixture(scope="module")
def as_unigram(path, tmp_path_factory):
    """Return unigram tokenizers with the same vocabulary, synthetic probabilities and extra whitespace removal."""

    def convert_to_unigram(model):
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        model.normalizer_spec.remove_extra_whitespaces = True
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -(4 + piece_id * 7919 % 4096 / 512) * (
                piece.type == piece.NORMAL
            )

    return load_tokenizers(
        write_modified_model(
            path, tmp_path_factory.mktemp("unigram"), convert_to_unigram
        )
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_shortest_path_encoding_matches_sentencepiece(both, texts):
    transducer, reference = both
    assert transducer.encode(
        [text.encode() for text in texts]
    ).to_pylist() == reference.encode(texts)


@settings(max_examples=200, deadline=None)
@given(TEXT_STRATEGY)
def test_unigram_encoding_likelihood_matches_sentencepiece(as_unigram, text):
    transducer, reference = as_unigram
    (ids,), expected = transducer.encode([text.encode()]).to_pylist(), reference.encode(
        text
    )
    assert reference.decode(ids) == reference.decode(expected)
    assert sum(map(reference.get_score, ids)) == pytest.approx(
        sum(map(reference.get_score, expected))
    )


@pytest.fixture(
    scope="module",
    params=[("nmt_nfkc", True), ("nfkc_cf", False)],
    ids=["default", "case folding"],
)
def with_character_map(path, tmp_path_factory, request):
    rule_name, remove_extra_whitespaces = request.param
    normalizer_proto = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_model_proto()

    def configure_normalizer(model):
        model.normalizer_spec.precompiled_charsmap = (
            type(model)
            .FromString(normalizer_proto)
            .normalizer_spec.precompiled_charsmap
        )
        model.normalizer_spec.remove_extra_whitespaces = remove_extra_whitespaces

    return load_tokenizers(
        write_modified_model(
            path, tmp_path_factory.mktemp("mapped"), configure_normalizer
        )
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        TEXT_STRATEGY
        | st.text("Ae \t\x00\x01\u0301\u0323\u00a8\u00a0\u3000ﬁ①ｶﾞ\u1100\u1161\u11a8ﷺ"),
        max_size=4,
    )
)
def test_character_mapping_matches_sentencepiece_across_chunk_boundaries(
    with_character_map, texts
):
    transducer, reference = with_character_map
    with patch.object(normaliser, "_BYTES_AT_ONCE", 7), patch.object(
        pieces, "BATCH_BYTES", 5
    ):
        actual = transducer.encode([text.encode() for text in [*texts, ""]]).to_pylist()
    assert actual == reference.encode([*texts, ""])


def test_corpus_encoding_matches_sentencepiece_and_round_trips(spark, sample_dir, both):
    encoded = [
        (doc["doc_id"], both[1].encode(doc["text"]))
        for doc in read_table_records(sample_dir, "documents")
    ]
    assert_same_rows(
        rows(queries.sentence_pieces(spark, sample_dir)),
        [(i, len(ids), ids, True) for i, ids in encoded],
    )


def test_edge_case_rows_round_trip(spark, path, both):
    model = pieces.PieceModel.read(path)
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_records()))
    expected = [
        (doc_id, both[1].encode(text or ""), text or "")
        for doc_id, text, _ in make_edge_case_records()
    ]
    for result_df in (
        pieces.decode(pieces.encode(docs_df, model), model),
        pieces.encode_and_decode(docs_df, model),
    ):
        assert_same_rows(rows(result_df, "doc_id", "piece_ids", "decoded"), expected)


def test_decode_handles_null_control_and_invalid_ids(spark, path):
    cases = [
        (None, ""),
        ([], ""),
        ([1, 261, 2], "t"),
        ([261, None, -5, 10**6], "t ⁇  ⁇  ⁇ "),
        ([261, 258], "t�"),
    ]
    input_df = spark.createDataFrame(cases, "piece_ids array<int>, expected string")
    assert all(
        actual == expected
        for actual, expected in rows(
            pieces.decode(input_df, pieces.PieceModel.read(path)), "decoded", "expected"
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(queries.tokenise_documents(documents(spark, []))) == []


def test_rejects_model_with_denormalizer_character_map(path, tmp_path):
    def add_denormalizer_map(model):
        model.denormalizer_spec.precompiled_charsmap = b"made up"

    with pytest.raises(ValueError, match="character map"):
        pieces.PieceModel.read(
            write_modified_model(path, tmp_path, add_denormalizer_map)
        )
