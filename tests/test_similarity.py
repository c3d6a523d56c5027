"""Test recommenders and similarity searches against plain Python references. All users and texts are synthetic."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import mean

import pytest

from refrain import schemas
from refrain.operators import (
    candidates,
    encoding,
    everyone,
    pair_scores,
    reach,
    recommend,
    similar_users,
    words,
)
from refrain.operators.candidates import LinkRule
from refrain.operators.everyone import recommend_for_every_user
from refrain.operators.reach import recommendation_reach
from refrain.operators.requests import recommendation_backtest
from refrain.plans.joins import join_balanced
from tests.support import (
    assert_same_rows,
    make_df,
    overlap,
    collect_rows,
    read_stored_rows,
    word_bags,
)

SAMPLE_TWEETS = [
    ("ann", "a a b"),
    ("ann", "c  d"),
    ("bob", "a a a b"),
    ("cat", "b c d"),
    ("dan", "A b,"),
]
SAMPLE_TWEETS += [("eve", "x  y"), ("fay", ""), ("two words", None), (None, "a a b")]


def families(seed):
    """Generate clusters of near-duplicate users with varying noise, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    tweets = list(SAMPLE_TWEETS)
    for cluster_id, size in enumerate([9, 10, 10, 12, 17, 30, 80, 200]):
        base_words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(size)]
        for member_id in range(12):
            noise = rng.choice([0, 0, 0.1, 0.2, 0.35])
            sampled_words = [word for word in base_words if rng.random() >= noise]
            noise_words = [
                f"w{rng.randrange(300)}"
                for _ in range(rng.randrange(int(size * noise) + 1))
            ]
            tweets += [
                (f"user{member_id}-{cluster_id}", " ".join(part))
                for part in (sampled_words, noise_words)
            ]
    return tweets + [
        (f"parrot{n}", "na " * n) for n in (9, 10, 14, 15, 20, 21, 700, 1000)
    ]


def links_by_brute_force(tweets, rule):
    bags, links = word_bags(tweets), []
    for user_a, user_b in combinations(sorted(bags), 2):
        score = overlap(bags[user_a], bags[user_b])
        union_size = bags[user_a].total() + bags[user_b].total() - score
        if score >= rule.min_score and score >= rule.similarity * union_size:
            links.append((user_a, user_b, score, score / union_size))
    return links


def exact_recommendations(tweets):
    bags = word_bags(tweets, " ")
    scores = {
        user: {
            other: overlap(bags[user], bags[other]) for other in bags if other != user
        }
        for user in bags
    }
    return {
        user: {other: s for other, s in row.items() if s}
        for user, row in scores.items()
        if any(row.values())
    }


def test_recommenders_differ_on_empty_tokens_and_zero_scores(spark):
    tweets = make_df(spark, SAMPLE_TWEETS, schemas.TWEETS)
    expected_overlapping = [(1, "bob", 3), (2, "cat", 3), (3, "eve", 1), (4, "fay", 1)]
    expected_all = [
        *expected_overlapping[:2],
        (3, "dan", 0),
        (4, "eve", 0),
        (5, "fay", 0),
        (6, "two words", 0),
    ]
    assert (
        collect_rows(recommend.recommend_users(tweets, "ann")) == expected_overlapping
    )
    assert collect_rows(recommend.recommend_users_all(tweets, "ann")) == expected_all


def test_handles_unknown_users_empty_tweets_and_negative_k(spark):
    tweets = make_df(spark, SAMPLE_TWEETS, schemas.TWEETS)
    assert collect_rows(words.user_words(tweets, "fay")) == []
    assert collect_rows(recommend.recommend_users_all(tweets, "fay", 2)) == [
        (1, "ann", 0),
        (2, "bob", 0),
    ]
    for lenient_fn in (
        recommend.recommend_users_normalized,
        recommend.recommend_users_rare_words,
    ):
        assert collect_rows(lenient_fn(tweets, "nobody")) == []
    for strict_fn in (words.user_words, recommend.recommend_users_all):
        with pytest.raises(ValueError, match="'nobody'"):
            strict_fn(tweets, "nobody")
    with pytest.raises(ValueError, match="negative"):
        recommend.recommend_users_all(tweets, "ann", -1)


@pytest.mark.parametrize(
    "pair, score", [("ann bob", 3), ("bob ann", 3), ("ann ann", 5), ("ann nobody", 0)]
)
def test_similarity_counts_repeated_words_and_is_symmetric(spark, pair, score):
    assert collect_rows(
        recommend.user_similarity(
            make_df(spark, SAMPLE_TWEETS, schemas.TWEETS), *pair.split()
        )
    ) == [(score,)]


@pytest.mark.parametrize(
    "rule",
    [
        similar_users.HIGH_SIMILARITY_RULE,
        LinkRule(Fraction(1, 3), 1),
        LinkRule(Fraction(1)),
    ],
)
@pytest.mark.parametrize("crowd", [4, 200])
def test_exact_search_matches_brute_force(spark, monkeypatch, rule, crowd):
    monkeypatch.setattr(candidates, "CROWD", crowd)
    monkeypatch.setattr(pair_scores, "WORDS_PER_SHARD", 16)
    tweets = families(seed=rule.min_score)
    pairs_df = similar_users.similar_user_pairs(
        make_df(spark, tweets, schemas.TWEETS), rule
    )
    assert_same_rows(collect_rows(pairs_df), links_by_brute_force(tweets, rule))


@pytest.mark.parametrize("crowd", [2, 200])
def test_approximate_search_has_high_recall_and_no_false_positives(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(candidates, "CROWD", crowd)
    monkeypatch.setattr(pair_scores, "WORDS_PER_SHARD", 16)
    at_threshold = [
        (f"{size}-{i}", " ".join(f"{i}:{j % 8}" for j in range(size)))
        for i in range(150)
        for size in (12, 24)
    ]
    tweets = families(seed=3) + at_threshold
    actual = collect_rows(
        similar_users.approx_similar_user_pairs(make_df(spark, tweets, schemas.TWEETS))
    )
    expected = set(links_by_brute_force(tweets, similar_users.MODERATE_SIMILARITY_RULE))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    missed = [similarity for *_, similarity in expected - set(actual)]
    assert (
        len(missed) <= 0.1 * len(expected)
        and missed.count(0.5) <= 0.1 * 150
        and 1.0 not in missed
    )


@pytest.mark.parametrize("crowd", [3, 200])
def test_groups_match_connected_components(spark, monkeypatch, crowd):
    monkeypatch.setattr(candidates, "CROWD", crowd)
    chain = [
        (f"link{i * 7 % 30}", " ".join(f"c{j}" for j in range(3 * i, 3 * i + 20)))
        for i in range(30)
    ]
    tweets = families(seed=5) + chain
    groups = {user: {user} for user in word_bags(tweets)}
    for user_a, user_b, *_ in links_by_brute_force(
        tweets, similar_users.HIGH_SIMILARITY_RULE
    ):
        merged = groups[user_a] | groups[user_b]
        groups.update(dict.fromkeys(merged, merged))
    assert len(groups["link0"]) == 30
    result_df = similar_users.similar_user_groups(
        make_df(spark, tweets, schemas.TWEETS)
    )
    assert_same_rows(
        collect_rows(result_df),
        [(user, min(group), len(group)) for user, group in groups.items()],
    )


@pytest.fixture
def scored(monkeypatch):
    """Record the number of candidate pairs the searches pass to each score_pairs call."""
    pair_counts = []

    def score_pairs_spy(bags, pairs):
        pair_counts.append(pairs.count())
        return pair_scores.score_pairs(bags, pairs)

    monkeypatch.setattr(similar_users, "score_pairs", score_pairs_spy)
    return pair_counts


def test_grouping_near_duplicates_scores_linear_number_of_pairs(spark, scored):
    base_text = " ".join(f"w{i}" for i in range(20))
    tweets = [(f"near{i}", f"{base_text} own{i}") for i in range(1000)] + [
        (f"same{i}", base_text) for i in range(1000)
    ]
    groups = similar_users.similar_user_groups(make_df(spark, tweets, schemas.TWEETS))
    assert collect_rows(groups.select("group_name", "group_size").distinct()) == [
        ("near0", 2000)
    ]
    assert sum(scored) <= 1000


@pytest.mark.parametrize(
    "search",
    [similar_users.similar_user_pairs, similar_users.approx_similar_user_pairs],
)
def test_users_sharing_only_a_template_are_not_paired(spark, scored, search):
    template = " ".join(f"w{i}" for i in range(13))
    tweets = [
        (f"bot{i}", " ".join([template, *[f"own{i}-{j}" for j in range(7)]]))
        for i in range(20_000)
    ]
    assert collect_rows(search(make_df(spark, tweets, schemas.TWEETS))) == []
    assert sum(scored) <= 5 * len(tweets)


def make_common_word_tweets(n_users):
    rng = random.Random(0)
    return [
        (f"user{i}", " ".join(f"w{word}" for word in rng.sample(range(300), 12)))
        for i in range(n_users)
    ]


def test_users_without_rare_words_produce_few_candidate_pairs(spark, monkeypatch):
    join_row_counts = []

    def join_balanced_spy(left, *args, **kwargs):
        joined_df = join_balanced(left, *args, **kwargs)
        join_row_counts.append(
            joined_df.count() if "user_id_a" in joined_df.columns else 0
        )
        return joined_df

    monkeypatch.setattr(candidates, "join_balanced", join_balanced_spy)
    tweets = make_common_word_tweets(16_000)
    near_duplicates = [
        (f"twin{i}", " ".join([*text.split()[2:], "x", "y"]))
        for i, (_, text) in enumerate(tweets[:200])
    ]
    pairs_df = similar_users.similar_user_pairs(
        make_df(spark, tweets + near_duplicates, schemas.TWEETS)
    )
    assert_same_rows(
        collect_rows(pairs_df),
        links_by_brute_force(
            tweets[:200] + near_duplicates, similar_users.HIGH_SIMILARITY_RULE
        ),
    )
    # Join rows are counted before filtering, so each pair appears in both orders.
    assert 0 < sum(join_row_counts) < 0.01 * 16_000**2


def test_backtest_counts_exact_mentions_of_other_known_users(spark):
    holdout = [
        ("ann", "@cat @cat @dan @ann @ @nobody @Bob @bob,"),
        ("ann", "@fay"),
        ("stranger", "@ann"),
        ("bob", "hi"),
    ]
    request_rows = [(1, "ann", 2), (2, "ann", 0), (3, "stranger", 5), (4, "bob", 9)]
    requests = make_df(spark, request_rows, schemas.RECOMMEND_REQUESTS)
    result_df = recommendation_backtest(
        *[make_df(spark, rows, schemas.TWEETS) for rows in (SAMPLE_TWEETS, holdout)],
        requests,
    )
    assert sorted(collect_rows(result_df)) == [
        (1, 2, 3, 1, 2),
        (2, 0, 3, 0, 2),
        (3, 0, 1, 0, None),
        (4, 2, 0, 0, None),
    ]


def test_reach_keeps_tied_user_and_prunes_users_with_fewer_words(spark, monkeypatch):
    candidate_users = set()
    original_challenges = reach._ExactListBuilder.challenges

    def challenges_spy(*args):
        candidate_users.update(
            row.user_name for row in original_challenges(*args).collect()
        )
        return original_challenges(*args)

    monkeypatch.setattr(reach, "LEADERS", 2)
    monkeypatch.setattr(reach._ExactListBuilder, "challenges", challenges_spy)
    tweets = [("start", "a b x x x"), ("wordy", "a b y y y"), ("terse", "a b")]
    tweets += [(f"brief{i}", "a") for i in range(50)]
    reach_df = recommendation_reach(
        make_df(spark, tweets, schemas.TWEETS), "start", k=1
    )
    assert_same_rows(
        collect_rows(reach_df), [("start", 0, None), ("terse", 1, "start")]
    )
    assert candidate_users == {"terse"}


@pytest.mark.parametrize("leaders", [2, 256])
def test_reach_uses_shortest_path_and_smallest_predecessor(spark, monkeypatch, leaders):
    monkeypatch.setattr(reach, "LEADERS", leaders)
    tweets = [
        ("s", "1 2"),
        ("b", "1 3 3"),
        ("a", "2 4 4"),
        ("t", "3 3 4 4 5 5 5"),
        ("end", "5 5 5"),
        ("apart", "6"),
    ]
    reach_df = recommendation_reach(make_df(spark, tweets, schemas.TWEETS), "s", k=2)
    assert_same_rows(
        collect_rows(reach_df),
        [("s", 0, None), ("a", 1, "s"), ("b", 1, "s"), ("t", 2, "a"), ("end", 3, "t")],
    )


def assert_recommendation_quality(result_df, tweets, k, quality):
    exact = exact_recommendations(tweets)
    actual = defaultdict(list)
    for user, rank, recommended_user, score in sorted(collect_rows(result_df)):
        assert (rank, score) == (len(actual[user]) + 1, exact[user][recommended_user])
        actual[user].append((-score, recommended_user))
    assert {user: len(top_k) for user, top_k in actual.items()} == {
        u: min(k, len(row)) for u, row in exact.items()
    }
    assert all(top_k == sorted(set(top_k)) for top_k in actual.values())
    ratios = [
        -sum(score for score, _ in actual[user]) / sum(sorted(row.values())[-k:])
        for user, row in exact.items()
    ]
    assert mean(ratios) >= quality


def test_every_user_gets_complete_near_optimal_top_k(spark, larger_dir):
    tweets = read_stored_rows(larger_dir, "tweets")
    assert_recommendation_quality(
        recommend_for_every_user(make_df(spark, tweets, schemas.TWEETS)),
        tweets,
        k=10,
        quality=0.95,
    )


def test_every_user_gets_complete_top_k_on_large_table_code_paths(
    spark, odd_dir, no_broadcast, monkeypatch
):
    monkeypatch.setattr(encoding, "BUSY_USER_BYTES", 200)
    monkeypatch.setattr(pair_scores, "WORDS_PER_SHARD", 8)
    tweets = read_stored_rows(odd_dir, "tweets")
    assert_recommendation_quality(
        recommend_for_every_user(make_df(spark, tweets, schemas.TWEETS), 3),
        tweets,
        k=3,
        quality=0.85,
    )


def test_candidate_search_expands_when_high_volume_users_mask_best_matches(spark):
    shared_words = [f"w{i}" for i in range(8)]
    similar_tweets = [(f"alike{i}", " ".join(shared_words)) for i in range(100)]
    long_tweets = [
        (f"{word}-{i}", f"{word} {f'{word}-{i}' * 30}")
        for word in shared_words
        for i in range(5)
    ]
    result_df = recommend_for_every_user(
        make_df(spark, similar_tweets + long_tweets, schemas.TWEETS), k=3
    )
    assert_recommendation_quality(
        result_df, similar_tweets + long_tweets, k=3, quality=1
    )


def test_common_word_recommendations_meet_quality_target_without_rescoring_pairs(
    spark, monkeypatch
):
    pairs_per_pass = []

    def score_pairs_spy(bags, pairs):
        pairs_per_pass.append(set(collect_rows(pairs)))
        return pair_scores.score_pairs(bags, pairs)

    monkeypatch.setattr(everyone, "score_pairs", score_pairs_spy)
    tweets = make_common_word_tweets(700)
    assert_recommendation_quality(
        recommend_for_every_user(make_df(spark, tweets, schemas.TWEETS), 3),
        tweets,
        k=3,
        quality=0.85,
    )
    assert len(pairs_per_pass) > 1 and sum(map(len, pairs_per_pass)) == len(
        set().union(*pairs_per_pass)
    )


def test_audit_false_acceptance_rate_is_within_significance_level():
    n = everyone.AUDIT_SAMPLE_SIZE
    required_mean = everyone.required_sample_mean(0.85)
    pass_probability = sum(
        math.comb(n, i) * 0.85**i * 0.15 ** (n - i)
        for i in range(math.ceil(required_mean * n), n + 1)
    )
    assert (
        required_mean < 0.97 and pass_probability <= everyone.AUDIT_SIGNIFICANCE_LEVEL
    )
