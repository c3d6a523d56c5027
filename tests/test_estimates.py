"""Compare approximate aggregations with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from refrain.cli import QUERIES
from refrain.operators import genres, words
from tests.support import collect_rows, run_sql, read_stored_rows, word_bags


@pytest.fixture(params=["odd_dir", "larger_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.06, abs=1)


def assert_quantiles(row, sales):
    sorted_sales = sorted(sales)
    assert row.n_albums == len(sorted_sales) and row.p50 <= row.p90 <= row.p99
    tolerance = 0.001 * len(sorted_sales) + 1
    for name, q in genres.QUANTILES.items():
        min_rank = bisect_left(sorted_sales, row[name]) + 1
        max_rank = bisect_right(sorted_sales, row[name])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= q * len(sorted_sales) <= max_rank + tolerance
        )


def assert_frequent_words(estimates, counts):
    threshold = counts.total() / 1000
    assert {word for word, n in counts.items() if n >= threshold} <= estimates.keys()
    assert all(
        counts[word] >= threshold / 2 >= abs(estimate - counts[word])
        for word, estimate in estimates.items()
    )


def test_catalog_summary_matches_raw_lines(spark, data_dir):
    summary = QUERIES["catalog_summary"](spark, data_dir).first()
    sources = {
        "artists": ("artist", 0),
        "countries": ("artist", 5),
        "albums": ("album", 0),
        "genres": ("album", 3),
    }
    for name, (kind, field_index) in sources.items():
        records = [
            line.split(",") for *_, line in read_stored_rows(data_dir, f"{kind}_lines")
        ]
        exact = len(
            {fields[field_index] for fields in records if len(fields) > field_index}
        )
        assert summary[f"distinct_{name}"] == approx_count(exact)
        assert collect_rows(QUERIES[f"approx_distinct_{name}"](spark, data_dir)) == [
            (approx_count(exact),)
        ]
    for name in (
        "min_year_of_pub",
        "max_year_of_pub",
        "min_year_of_birth",
        "max_year_of_birth",
    ):
        assert summary[name] == QUERIES[name](spark, data_dir).first()[name]


def test_artists_per_genre_and_year(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT CASE grouping(genre, year_of_pub) WHEN 0 THEN 'genre_year' WHEN 1 THEN 'genre' ELSE 'total' END,
            genre, year_of_pub, count(DISTINCT artist_id)
        FROM albums WHERE artist_id IS NOT NULL GROUP BY ROLLUP (genre, year_of_pub)""",
    ).fetchall()
    actual = collect_rows(QUERIES["approx_artists_per_genre_and_year"](spark, data_dir))
    assert len(actual) == len(exact)
    assert {row[:3]: row[3] for row in actual} == {
        row[:3]: approx_count(row[3]) for row in exact
    }


def test_vocabulary_per_user(spark, data_dir):
    bags = word_bags(read_stored_rows(data_dir, "tweets"))
    actual = sorted(
        collect_rows(QUERIES["approx_vocabulary_per_user"](spark, data_dir))
    )
    assert actual == [
        (user, bags[user].total(), approx_count(len(bags[user])))
        for user in sorted(bags)
        if bags[user]
    ]


def test_sales_quantiles(spark, data_dir):
    sales_by_genre = defaultdict(list)
    non_null_sales = run_sql(
        data_dir,
        "SELECT genre, num_of_sales FROM albums WHERE num_of_sales IS NOT NULL",
    )
    for genre, sales in non_null_sales.fetchall():
        sales_by_genre[genre].append(sales)
    actual = QUERIES["approx_sales_quantiles_per_genre"](spark, data_dir).collect()
    assert len(actual) == len(sales_by_genre)
    for row in actual:
        assert_quantiles(row, sales_by_genre[row.genre])


def test_quantiles_of_many_values_beyond_double_precision(spark):
    sales = range(2**60 + 1, 2**60 + 600_000, 2)
    albums = spark.range(sales.start, sales.stop, sales.step, 8).selectExpr(
        "'Pop' AS genre", "id AS num_of_sales"
    )
    assert_quantiles(genres.approx_sales_quantiles_per_genre(albums).first(), sales)


def test_frequent_words(spark, data_dir):
    texts = [
        text for _, text in read_stored_rows(data_dir, "tweets") if text is not None
    ]
    estimates = dict(collect_rows(QUERIES["approx_frequent_words"](spark, data_dir)))
    assert_frequent_words(
        estimates, Counter(word for text in texts for word in text.split(" "))
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    word = (
        F.when(row_id < 100_000, F.floor(F.sqrt(row_id)))
        .otherwise(row_id)
        .cast("string")
    )
    estimates = dict(
        collect_rows(
            words.approx_frequent_words(spark.range(400_000).select(word.alias("text")))
        )
    )
    assert_frequent_words(
        estimates,
        Counter(str(math.isqrt(i) if i < 100_000 else i) for i in range(400_000)),
    )
