import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from refrain.functions import arrays
from refrain.functions.fields import ALBUM_LINES, ARTIST_LINES, TWEET_LINES
from refrain.functions.minhash import weighted_minhash
from refrain.functions.numbers import exact_sum
from refrain.functions.words import has_word, split_at_spaces, split_at_white_space
from refrain.operators.parsing import find_invalid_lines, parse_fields, parse_records
from refrain.session import settings
from tests.support import make_df, make_lines_df, collect_rows


def test_tokenizers_match_python_split_on_unicode_input(spark):
    code_points = [*range(0x3100), 0xFEFF, 0xFFFF, 0x1F3B8, sys.maxunicode]
    texts = [f"a{chr(code_point)}b" for code_point in code_points] + [
        "",
        " ",
        "  a  b ",
        "é " * 50_000,
    ]
    text = F.col("text")
    df = make_df(spark, [(t,) for t in texts], "text string")
    result = collect_rows(
        df.select(split_at_spaces(text), split_at_white_space(text), has_word(text))
    )
    assert result == [(t.split(" "), t.split(), bool(t.split())) for t in texts]


def test_integer_parsing_allows_only_digits_sign_and_padding(spark):
    valid = {"7": 7, " 7 ": 7, "+7": 7, "-07": -7, "9" * 18: 10**18 - 1}
    invalid = [
        "",
        " ",
        "7.0",
        "7x",
        "1e3",
        "9" * 19,
        "+ 7",
        "7\t",
        "7\n",
        "7\N{NEXT LINE}",
        "٧",
    ]
    accepted, rejected = parse_fields(
        make_lines_df(spark, [*valid, *invalid]), ALBUM_LINES, ["album_id"]
    )
    assert [row.album_id for row in accepted.collect()] == list(valid.values())
    assert [row.raw_line for row in rejected.collect()] == invalid


def test_parse_fields_validates_only_requested_fields(spark):
    # Synthetic malformed lines.
    lines = make_lines_df(
        spark, ["x,y,Title,Pop", "1,2,Title,Rock,2000,9,n/a,1,1,1", "1,2,Title"]
    )
    assert collect_rows(
        parse_fields(lines, ALBUM_LINES, ["genre"]).accepted.select("genre")
    ) == [("Pop",), ("Rock",)]
    assert parse_fields(
        lines, ALBUM_LINES, ["genre", "num_of_sales"]
    ).accepted.isEmpty()


def test_parse_records_preserves_text_and_drops_extra_fields(spark):
    artists = parse_records(
        make_lines_df(spark, ['1,"Bo, ,dj,,Åland ,,,0150,surplus']), ARTIST_LINES
    ).accepted
    assert collect_rows(artists.select(ARTIST_LINES.schema.names)) == [
        (1, '"Bo', " ", "dj", None, "Åland ", "", "", "0150")
    ]
    tweets = parse_records(
        make_lines_df(spark, ["ann\t a \tlost", "\t", "no tab"]), TWEET_LINES
    ).accepted
    assert collect_rows(tweets.select("user_name", "text")) == [
        ("ann", " a "),
        ("", ""),
    ]


def test_invalid_lines_report_first_matching_reason(spark):
    # Synthetic malformed lines.
    reasons = {
        "": "blank",
        ",x": "too_few_fields",
        ",,,,x,,,,,": "missing_id",
        " ,,,,,,,,": "bad_number",
        "1,,,,x,,,,,": "bad_number",
        "1,,,,,,,,,": "surplus_fields",
    }
    invalid_lines = find_invalid_lines(
        make_lines_df(spark, [*reasons, "1,,,,,,,,"]), ARTIST_LINES
    )
    assert dict(collect_rows(invalid_lines.select("raw_line", "reason"))) == reasons


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_sum_fails_only_when_total_overflows(spark, ansi):
    max_long = 2**63 - 1
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            make_df(spark, [(max_long,), (max_long,), (-max_long,)], "n bigint")
            .agg(exact_sum("n"))
            .first()[0]
            == max_long
        )
        with pytest.raises(Exception, match="does not fit in 64 bits"):
            make_df(spark, [(max_long,), (1,)], "n bigint").agg(exact_sum("n")).first()


def test_sparse_matmul_matches_dense(monkeypatch):
    monkeypatch.setattr(arrays, "RUN_LENGTH", 7)
    rng = np.random.default_rng(0)
    sparse = rng.random((20, 30)) * (rng.random((20, 30)) < 0.4)
    sparse[[0, 7, 19]] = 0
    columns = arrays.unpack_lists(pa.array([np.flatnonzero(row) for row in sparse]))
    weights = sparse[sparse != 0]
    right = rng.random((30, 3))
    left = rng.random((20, 3))
    assert np.allclose(arrays.sparse_matmul(columns, weights, right), sparse @ right)
    assert np.allclose(
        arrays.sparse_transpose_matmul(columns, weights, left, 30), sparse.T @ left
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1, 2: 1, 3: 1}, {2: 1, 3: 1, 4: 1}),
        ({1: 1}, {1: 2}),
        ({1: 7, 2: 1, 3: 2}, {1: 3, 2: 4}),
        ({1: 50, 2: 100}, {1: 90, 2: 70}),
        ({1: 10**12}, {1: 4 * 10**12}),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    bags = [one, other]
    words = arrays.unpack_lists(pa.array([list(bag) for bag in bags]))
    counts = np.array([n for bag in bags for n in bag.values()])
    signature_a, signature_b = weighted_minhash(words, counts, 20_000)
    intersection = sum(min(n, other.get(word, 0)) for word, n in one.items())
    union = sum(one.values()) + sum(other.values()) - intersection
    assert np.mean(signature_a == signature_b) == pytest.approx(
        intersection / union, abs=0.015
    )
