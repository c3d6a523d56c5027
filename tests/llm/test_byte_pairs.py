import base64
import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from refrain.llm import queries
from refrain.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_texts,
)
from tests.llm.corpora import make_documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows, read_stored_rows


def make_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    lines = (
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER).read_bytes().splitlines()
    )
    return make_reference_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def assert_encoding_matches_reference(texts, vocabulary, reference):
    assert encode_texts(pa.array(texts), vocabulary).to_lists().to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("aàs't1.  \n\t\x1c\x85\xa0 　"), min_size=1, max_size=8
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    assert_encoding_matches_reference(texts, vocabulary, library)


def test_character_classes_match_tiktoken(vocabulary, library):
    characters = [
        chr(code_point)
        for code_point in range(0x14000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_encoding_matches_reference(
        [f"{c}'s a{c}  {c}" for c in characters], vocabulary, library
    )


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_tiktoken_with_ties_and_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([b]) for b in range(256)] + rng.sample(tokens, 35)
        )
    }
    texts = [
        "".join(rng.choices(["a", "b", "aaaaa", "abab"], k=k))
        for k in [*range(40), 300, 1500]
    ]
    assert_encoding_matches_reference(
        [*texts, "a" * 2001, *map(bytes.decode, tokens)],
        Vocabulary.of(ranks),
        make_reference_encoding(ranks),
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_exactly(spark, vocabulary, library, packed):
    encoded = encode(
        with_conflicting_columns(make_documents(spark, edge_case_rows())),
        vocabulary,
        packed,
        round_trip=True,
    )
    expected = [
        (doc_id, len(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(collect_rows(encoded.drop("ids")), expected)
    assert_same_rows(collect_rows(decode(encoded, vocabulary).drop("ids")), expected)


def test_decode_treats_null_ids_as_empty_and_overwrites_decoded_column(
    spark, vocabulary, library
):
    ids = library.encode("hi")
    df = make_df(
        spark,
        [(None, "old", 1), (ids, "old", None)],
        "ids array<int>, decoded string, n int",
    )
    assert collect_rows(decode(df, vocabulary)) == [(None, 1, b""), (ids, None, b"hi")]


def test_empty_input(spark, vocabulary):
    assert (
        collect_rows(decode(encode(make_documents(spark, []), vocabulary), vocabulary))
        == []
    )


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, sample_dir, library):
    expected = []
    for doc_id, text, *_ in read_stored_rows(sample_dir, "documents"):
        ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(data).hexdigest() for data in (ids, text.encode())],
            )
        )
    assert_same_rows(
        collect_rows(queries.token_round_trip(spark, sample_dir)), expected
    )
