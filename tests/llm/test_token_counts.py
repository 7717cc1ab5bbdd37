import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from skyledger.llm import queries
from skyledger.llm.token_counts import Automaton, read_vocabulary, with_token_counts
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    read_table_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def greedy_count(word, vocabulary):
    count, start = 0, 0
    while start < len(word):
        ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if "##" * (start > 0) + word[start:end] in vocabulary
        ]
        if not ends:
            return None
        count, start = count + 1, max(ends)
    return count


def build_reference_tokenizer(vocabulary):
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def reference_token_counts(tokenizer, text):
    ids = tokenizer.encode(text or "").ids
    return len(ids), ids.count(0)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@given(
    st.sets(st.from_regex(r"(##)?[abc]{1,5}", fullmatch=True), max_size=25),
    st.text("abc", min_size=1, max_size=14),
)
def test_automaton_count_equals_greedy_longest_match(pieces, word):
    assert Automaton.compile(pieces).count(word) == greedy_count(word, pieces)


def test_corpus_token_counts_match_reference_tokenizer(spark, sample_dir, vocabulary):
    tokenizer = build_reference_tokenizer(vocabulary)
    expected = [
        (doc["doc_id"], *reference_token_counts(tokenizer, doc["text"]))
        for doc in read_table_records(sample_dir, "documents")
    ]
    assert_same_rows(rows(queries.word_piece_counts(spark, sample_dir)), expected)


def test_edge_case_rows_are_counted_independently(spark, vocabulary):
    # The reference tokenizer takes cubic time on a very long word, so the next test covers it with hard-coded counts.
    records = [
        record
        for record in make_edge_case_records()
        if not (record[1] or "").startswith("aaa")
    ]
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, records)), vocabulary
    )
    tokenizer = build_reference_tokenizer(vocabulary)
    expected = [
        (doc_id, *reference_token_counts(tokenizer, text), "theirs")
        for doc_id, text, _ in records
    ]
    assert_same_rows(
        rows(counts_df, "doc_id", "n_tokens", "n_unknown", "score"), expected
    )


def test_long_words_are_counted_without_truncation(spark):
    docs_df = documents(spark, [(1, "A" * 300_001), (2, "a" * 300_000 + "b")])
    counts_df = with_token_counts(docs_df, ["a", "##a", "##aaa"], lower_case=True)
    assert sorted(rows(counts_df, "doc_id", "n_tokens", "n_unknown")) == [
        (1, 100_001, 0),
        (2, 1, 1),
    ]


def test_empty_table_returns_no_counts(spark):
    assert rows(with_token_counts(documents(spark, []), ["a"])) == []


def test_reads_vocabulary_from_text_and_json(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able")
    build_reference_tokenizer(["un", "##able"]).save(str(tmp_path / "tokenizer.json"))
    for name in ("vocab.txt", "tokenizer.json"):
        assert (
            Automaton.compile(read_vocabulary(str(tmp_path / name))).count("unable")
            == 2
        )
    with pytest.raises(ValueError, match="WordPiece"):
        read_vocabulary(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))
