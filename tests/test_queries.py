"""Compare each built-in query with its equivalent DuckDB SQL."""

import math
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from refrain.cli import QUERIES
from refrain.plans.materialize import temporary_scratch
from refrain.queries import equivalent_sql
from tests.support import assert_same_rows, collect_rows, run_sql, typed_columns

SQL = equivalent_sql()

WITH_SIZE_CHECKS = [
    "albums_with_artists",
    "artist_mtv_ranking_all_countries",
    "artists_with_top_mtv_score",
    "catalog_refresh_job",
    "catalog_summary_per_country",
    "recommend_artists",
    "recommend_batch",
    "recommend_users",
    "recommend_users_normalized",
    "recommend_users_rare_words",
    "recommendation_backtest",
    "recommendation_changes",
    "recommendation_reach",
    "recommendation_shared_words",
    "similar_user_groups",
    "similar_user_pairs",
    "stream_daily_tweet_activity",
    "stream_recommend_users",
    "top_albums_with_country",
    "upsert_albums",
    "user_similarity_batch",
]


@pytest.fixture(scope="module")
def answer(spark, request):
    """Return a getter for a query's dtypes and rows. Each test's selected queries run concurrently to save time."""
    futures_by_test = {}

    def run_query(name, data_dir):
        with temporary_scratch(spark):
            result_df = QUERIES[name](spark, data_dir)
            return result_df.dtypes, collect_rows(result_df)

    def get_result(test_func, name, data_dir):
        if test_func not in futures_by_test:
            names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(6) as pool:
                futures_by_test[test_func] = {
                    query: pool.submit(run_query, query, data_dir) for query in names
                }
        return futures_by_test[test_func][name].result()

    return get_result


def assert_matches_sql(actual, data_dir, name):
    (dtypes, rows), expected = actual, run_sql(data_dir, SQL[name])
    assert dtypes == typed_columns(expected)
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", SQL)
def test_sample_tables(answer, sample_dir, name):
    assert_matches_sql(answer(test_sample_tables, name, sample_dir), sample_dir, name)


@pytest.mark.parametrize("name", SQL)
def test_odd_tables(answer, odd_dir, name):
    assert run_sql(
        odd_dir, SQL[name]
    ).fetchall(), "The odd tables should give every query something to do"
    assert_matches_sql(answer(test_odd_tables, name, odd_dir), odd_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_bare_tables(answer, bare_dir, name):
    dtypes, rows = answer(test_bare_tables, name, bare_dir)
    if name in SQL:
        assert_matches_sql((dtypes, rows), bare_dir, name)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(answer, empty_dir, name):
    get_result = partial(answer, test_empty_tables, name, empty_dir)
    if name in ("user_words", "recommend_users_all"):
        with pytest.raises(ValueError, match="no tweets of the user"):
            get_result()
    elif name in SQL:
        assert_matches_sql(get_result(), empty_dir, name)
    elif name == "catalog_reports_job":
        _, rows = get_result()
        assert [n_lines for *_, n_lines in sorted(rows)] == [
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            1,
        ]
    else:
        _, rows = get_result()
        assert {value for row in rows for value in row} <= {0, None, "total"}
