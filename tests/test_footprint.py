"""Test the disk usage and per-task data volume of jobs. All users and texts are synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from refrain import schemas
from refrain.operators import (
    encoding,
    everyone,
    pair_scores,
    reach,
    recommend,
    similar_users,
    words,
)
from refrain.operators.overlap import score_all_matches
from refrain.plans import joins, materialize, parallel
from refrain.session import settings
from refrain.sources.writers import write_table
from tests.support import make_df, overlap, get_executed_plan, collect_rows

N_USERS, N_WORDS = 200, 300
QUERY_USERS = ["busy", *[f"user{i:03}" for i in range(0, 110, 10)]]


@pytest.fixture(scope="module")
def texts():
    """Generate texts for pairs of users who differ by one word, plus one high-volume user to add skew."""
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(N_WORDS)]
    samples = [rng.choices(vocabulary, k=60) for _ in range(N_USERS // 2)]
    near_duplicates = [
        (f"user{i:03}", " ".join(samples[i // 2][i % 2 :])) for i in range(N_USERS)
    ]
    return near_duplicates + [("busy", " ".join(vocabulary * 2))]


@pytest.fixture(scope="module")
def bags(texts):
    return {user: Counter(text.split()) for user, text in texts}


@pytest.fixture
def tweets(spark, texts):
    return make_df(spark, [*texts, (None, "w0"), ("busy", None)], schemas.TWEETS)


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    monkeypatch.setattr(materialize, "shared_folder", lambda _: str(tmp_path))
    return tmp_path


def files_with_columns(directory, *columns):
    return [
        file
        for file in directory.rglob("*.parquet")
        if set(columns) <= set(pq.read_schema(file).names)
    ]


def stored_numbers_per_word(directory):
    tables = [
        pq.read_table(file) for file in files_with_columns(directory, "words", "values")
    ]
    return (
        sum(len(values) for table in tables for values in table["values"].to_pylist())
        / 8
        / N_WORDS
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(encoding, "BUSY_USER_BYTES", 1000)
    monkeypatch.setattr(encoding, "TEXT_BYTES_PER_TASK", 2000)


def max_task_row_fraction(directory, *columns):
    """Return the maximum fraction of rows in one part file of the largest table with the given columns."""
    row_counts_by_table = {}
    for file in files_with_columns(directory, *columns):
        row_counts_by_table.setdefault(file.parent, []).append(
            pq.read_metadata(file).num_rows
        )
    row_counts = max(row_counts_by_table.values(), key=sum)
    return max(row_counts) / sum(row_counts)


def test_vocabulary_profile_bounds_task_size(tweets, bags, scratch, small_tasks):
    actual = words.user_vocabulary_profile(tweets).select(
        "user_name", "n_words", "n_distinct_words", "top_word"
    )
    expected = [
        (user, bag.total(), len(bag), max(sorted(bag), key=bag.get))
        for user, bag in bags.items()
    ]
    assert sorted(collect_rows(actual)) == sorted(expected)
    assert max_task_row_fraction(scratch, "user_id", "word", "n") < 0.125


def similar_user_pairs():
    return [(f"user{i:03}", f"user{i + 1:03}") for i in range(0, N_USERS, 2)]


def test_bucket_counting_bounds_task_size(tweets, scratch, monkeypatch):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 1000)
    assert (
        sorted(
            collect_rows(
                similar_users.approx_similar_user_pairs(tweets).select(
                    "user_a", "user_b"
                )
            )
        )
        == similar_user_pairs()
    )
    file_metadata = [
        pq.read_metadata(file)
        for file in files_with_columns(scratch, "bucket", "count")
    ]
    buckets_per_file = [
        metadata.num_rows for metadata in file_metadata if metadata.num_columns == 2
    ]
    assert max(buckets_per_file) < 0.125 * sum(buckets_per_file)


def test_similar_user_groups_word_selection_bounds_task_size(
    tweets, scratch, small_tasks
):
    expected = [
        ("busy", "busy", 1),
        *[(user, pair[0], 2) for pair in similar_user_pairs() for user in pair],
    ]
    assert sorted(collect_rows(similar_users.similar_user_groups(tweets))) == expected
    assert max_task_row_fraction(scratch, "word", "remaining") < 0.125


def test_similar_user_pairs_bounds_task_size_with_skewed_users(
    spark, texts, scratch, small_tasks
):
    padding = [
        (user, " " * 1000) for user in ("user000", "user003", "user004", "user005")
    ]
    actual = similar_users.similar_user_pairs(
        make_df(spark, texts + padding, schemas.TWEETS)
    )
    assert (
        sorted(collect_rows(actual.select("user_a", "user_b"))) == similar_user_pairs()
    )
    assert max_task_row_fraction(scratch, "word", "remaining") < 0.125


def test_score_pairs_avoids_shuffling_words_for_hot_key(
    spark, tweets, bags, monkeypatch
):
    shuffled_pairs = []

    def spy_join_balanced(left, right, on, *args, **kwargs):
        if "b_words" in left.columns and not joins.fits_broadcast(right):
            shuffled_pairs.extend(collect_rows(left.select("a", "b")))
        return joins.join_balanced(left, right, on, *args, **kwargs)

    monkeypatch.setattr(pair_scores, "join_balanced", spy_join_balanced)
    monkeypatch.setattr(pair_scores, "WORDS_PER_SHARD", 100)
    encoded = encoding.encode_counts(tweets, words.split_at_spaces)
    bags_by_id = {
        row.user_id: bags[row.user_name] for row in encoded.users.rows.collect()
    }
    pairs = [
        (a, b) for a, b in combinations(sorted(bags_by_id), 2) if a == 1 or b == a + 1
    ]
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: "10000"}):
        scored = pair_scores.score_pairs(
            pair_scores.pack_word_bags(encoded.counts),
            make_df(spark, pairs, "a long, b long"),
        )
        actual = collect_rows(scored.select("a", "b", "score"))
    assert sorted(actual) == [
        (a, b, overlap(bags_by_id[a], bags_by_id[b])) for a, b in pairs
    ]
    assert sorted(shuffled_pairs) == [(a, b) for a, b in pairs if a > 1]


def test_recommendations_are_unchanged_with_partial_broadcast(
    spark, tweets, small_tasks
):
    expected = collect_rows(
        everyone.recommend_for_every_user(tweets, k=3, min_quality=0)
    )
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: "20000"}):
        assert sorted(
            collect_rows(everyone.recommend_for_every_user(tweets, k=3, min_quality=0))
        ) == sorted(expected)


@pytest.fixture
def large_input(small_tasks, monkeypatch):
    monkeypatch.setattr(words, "SMALL_INPUT_BYTES", -1)


def test_word_counting_for_recommendations_bounds_task_size(
    tweets, scratch, large_input
):
    counts = write_table(words.user_word_counts(tweets), str(scratch / "counts"))
    actual = recommend.recommend_from_counts(counts, "user000", 2).select("user_name")
    assert sorted(collect_rows(actual)) == [("busy",), ("user001",)]
    assert max_task_row_fraction(scratch, "user_name", "word", "n") < 0.125


def test_reach_word_counting_bounds_task_size(
    tweets, scratch, large_input, monkeypatch
):
    monkeypatch.setattr(reach, "LEADERS", 8)
    actual = reach.recommendation_reach(tweets, "user000", k=2).where("hops < 2")
    assert sorted(collect_rows(actual)) == [
        ("busy", 1, "user000"),
        ("user000", 0, None),
        ("user001", 1, "user000"),
    ]
    assert max_task_row_fraction(scratch, "user_name", "word", "n") < 0.125


def test_word_counting_is_exact_and_bounds_task_size_without_broadcast(
    tweets, bags, scratch, large_input, no_broadcast
):
    counts = write_table(
        words.user_word_counts(tweets.union(tweets)), str(scratch / "counts")
    )
    expected = [
        (user, word, 2 * n) for user, bag in bags.items() for word, n in bag.items()
    ]
    assert sorted(collect_rows(counts)) == sorted(expected)
    assert max_task_row_fraction(scratch, "user_name", "word", "n") < 0.125


@pytest.fixture(
    params=["10000000", "20000", "-1"],
    ids=["all_broadcast", "part_broadcast", "none_broadcast"],
)
def few_pairs_per_task(spark, request, monkeypatch):
    monkeypatch.setattr("refrain.operators.overlap.PAIRS_PER_TASK", 150)
    broadcast_conf = {
        joins.BROADCAST_LIMIT_SETTING: request.param,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_conf):
        yield


def assert_aggregated_in_small_tasks(scores):
    """Assert that each partition holds under 1/8 of the scores and that partial sums are not shuffled."""
    partition_sizes = Counter(
        row[0] for row in scores.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.125 * partition_sizes.total()
    plan_lines = get_executed_plan(scores).splitlines()
    assert not any(
        "Exchange" in line and "partial_sum" in next_line
        for line, next_line in pairwise(plan_lines)
    )


def test_reach_score_aggregation_bounds_task_size(
    spark, tweets, bags, few_pairs_per_task, monkeypatch
):
    captured_scores = []
    original_challenges = reach._ExactListBuilder.challenges

    def spy_challenges(*args):
        captured_scores.append(original_challenges(*args))
        return captured_scores[-1]

    monkeypatch.setattr(reach, "LEADERS", 8)
    monkeypatch.setattr(reach._ExactListBuilder, "challenges", spy_challenges)
    actual = reach._ExactListBuilder(tweets, 3).lists_of(
        make_df(spark, [(user,) for user in QUERY_USERS], "user_name string")
    )
    ranked = {
        a: sorted((-overlap(bags[a], bags[b]), b) for b in bags if b != a)
        for a in QUERY_USERS
    }
    expected = {
        user: sorted(candidate for _, candidate in candidates[:3])
        for user, candidates in ranked.items()
    }
    assert {user: sorted(targets) for user, targets in collect_rows(actual)} == expected
    assert_aggregated_in_small_tasks(*captured_scores)


def test_score_all_matches_bounds_task_size(tweets, bags, few_pairs_per_task):
    counts = materialize.stage(words.user_word_counts(tweets)).repartition(
        16, "user_name"
    )
    scores = score_all_matches(
        counts, materialize.measure(counts.where(F.col("user_name").isin(QUERY_USERS)))
    )
    expected = [
        (a, b, score)
        for a in QUERY_USERS
        for b in bags
        if b != a and (score := overlap(bags[a], bags[b]))
    ]
    assert sorted(collect_rows(scores)) == sorted(expected)
    assert_aggregated_in_small_tasks(scores)


def test_reach_word_lookup_for_many_users_bounds_task_size(
    tweets, bags, no_broadcast, monkeypatch
):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 500)
    builder = reach._ExactListBuilder(tweets, 3)
    actual = collect_rows(
        builder.counts_of(builder.sizes).select(
            F.spark_partition_id(), "user_name", "word", "n", "size"
        )
    )
    expected = [
        (user, word, n, bag.total())
        for user, bag in bags.items()
        for word, n in bag.items()
    ]
    assert sorted(row[1:] for row in actual) == sorted(expected)
    assert max(Counter(row[0] for row in actual).values()) < 0.125 * len(actual)
