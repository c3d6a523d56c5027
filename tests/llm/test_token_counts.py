import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from refrain.llm import queries, token_counts
from refrain.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_stored_rows

FRAGMENTS = [
    "a",
    "aaaa",
    "'S",
    "'re",
    " ",
    "\n",
    "É",
    "é",
    "ß",
    "Σ",
    "7",
    "!",
    "\xa0",
    "\x1c",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def expected_rows(rows, library_count):
    counts = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text, *_ in rows
    ]
    return [(*row, row[-1] > 2048) for row in counts]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_counts_match_tokenizers_library_for_arbitrary_text(
    counter, library_count, texts
):
    assert counter.count_texts(pa.array(texts)).tolist() == list(
        map(library_count, texts)
    )


def test_counts_match_tokenizers_library_for_latin_characters(counter, library_count):
    texts = [
        f"a{chr(code_point)}'S {chr(code_point)}b<|ENDOFTEXT|>{chr(code_point)}"
        for code_point in range(0x300)
    ]
    assert counter.count_texts(pa.array(texts)).tolist() == list(
        map(library_count, texts)
    )


def test_word_cache_eviction_does_not_change_counts(
    counter, library_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 3)
    assert counter.count_texts(pa.array([prose(1, 500)])).tolist() == [
        library_count(prose(1, 500))
    ]


def test_handles_edge_case_rows_and_texts_at_token_limit(spark, counter, library_count):
    rows = [*edge_case_rows(), (10, "a " * 2048), (11, "a " * 2049)]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, rows)), counter
    )
    assert_same_rows(collect_rows(counts_df), expected_rows(rows, library_count))


def test_empty_input_returns_no_rows(spark, counter):
    assert collect_rows(count_tokens(make_documents(spark, []), counter)) == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        TokenCounter(queries.resolve_tokenizer_path("byte_bpe_50k.json"))


def test_document_token_counts_query_matches_tokenizers_library(
    spark, sample_dir, library_count
):
    expected = expected_rows(read_stored_rows(sample_dir, "documents"), library_count)
    assert_same_rows(
        collect_rows(queries.document_token_counts(spark, sample_dir)), expected
    )
