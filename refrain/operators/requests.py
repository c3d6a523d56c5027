"""Process request tables in batch. Duplicate requests are computed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.words import split_at_white_space
from refrain.operators.encoding import encode_counts
from refrain.operators.overlap import score_all_matches, best_matches
from refrain.operators.pair_scores import pack_word_bags, score_pairs
from refrain.operators.parsing import ValidationResult
from refrain.operators.words import add_up, user_word_counts, word_occurrences
from refrain.plans.joins import fits_broadcast, join_balanced
from refrain.plans.materialize import Measured, measure, stage
from refrain.plans.parallel import repartition_small_input
from refrain.plans.ranking import max_group_limit_k, number_rows_per_group


def validate_requests(requests: DataFrame) -> ValidationResult:
    """Split recommendation requests into valid and invalid rows. A user and a non-negative ``k`` are required."""
    is_valid = (
        F.col("user_name").isNotNull() & F.col("k").isNotNull() & (F.col("k") >= 0)
    )
    return ValidationResult(requests.where(is_valid), requests.where(~is_valid))


def recommend_batch(tweets: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``recommend_users`` result for the ``user_name`` and ``k`` of each valid request.

    A very large ``k`` requires a full sort, so those requesters are processed separately.
    """
    requesters = requests.groupBy("user_name").agg(F.max("k").alias("k"))
    is_large_k = F.col("k") > max_group_limit_k(requests)
    small_k, large_k = requesters.agg(
        *[F.max(F.when(cond, F.col("k"))) for cond in (~is_large_k, is_large_k)]
    ).first()
    matches = best_matches(
        *_build_scoring_counts(tweets, requesters.where(~is_large_k)), small_k or 0
    )
    if large_k:
        matches = matches.union(
            best_matches(
                *_build_scoring_counts(tweets, requesters.where(is_large_k)), large_k
            )
        )
    request_params = requests.select(
        "request_id", F.col("user_name").alias("asker"), "k"
    )
    return (
        join_balanced(request_params, matches, "asker")
        .where(F.col("place") <= F.col("k"))
        .select(
            "request_id", "place", F.col("user_name").alias("recommended_name"), "score"
        )
    )


def recommendation_backtest(
    tweets: DataFrame, later_tweets: DataFrame, requests: DataFrame
) -> DataFrame:
    """Evaluate ``recommend_batch`` for each valid request against the requester's later mentions.

    A mention is an "@name" token in ``later_tweets`` that names another user in ``tweets``. ``n_hits`` is
    the overlap between the ``n_recommended`` and the ``n_mentioned`` users. ``best_place`` is the best rank
    of a mentioned user among all candidates, and may exceed ``k``.
    """
    requesters = measure(requests.select("user_name").distinct())
    pair_keys = ["asker", "user_name"]
    words = word_occurrences(
        join_balanced(later_tweets, requesters, "user_name", "left_semi")
    )
    tags = (
        words.where(F.col("word").startswith("@"))
        .select("user_name", F.substr("word", F.lit(2)))
        .toDF(*pair_keys)
    )
    distinct_tags = measure(
        tags.where(~F.col("user_name").isin("", F.col("asker"))).distinct()
    )
    known_users = join_balanced(
        tweets.select("user_name"), distinct_tags, "user_name", "left_semi"
    ).distinct()
    mentions = measure(
        join_balanced(
            distinct_tags.rows,
            distinct_tags.bounding(known_users),
            "user_name",
            "left_semi",
        )
    )

    # Only candidates scoring at least as high as the requester's lowest-scoring mention need to be ranked.
    scores = stage(score_all_matches(*_build_scoring_counts(tweets, requesters.rows)))
    cutoffs = (
        join_balanced(scores, mentions, pair_keys, "left_semi")
        .groupBy("asker")
        .agg(F.min("score").alias("lowest"))
    )
    pruned = join_balanced(scores, mentions.bounding(cutoffs), "asker").where(
        F.col("score") >= F.col("lowest")
    )
    ranks = join_balanced(
        number_rows_per_group(pruned, "asker", [F.desc("score"), "user_name"]),
        mentions,
        pair_keys,
    )

    request_params = requests.select(
        "request_id", F.col("user_name").alias("asker"), "k"
    )
    distinct_params = request_params.select("asker", "k").distinct()
    rank = F.col("place")
    metrics = (
        join_balanced(distinct_params, ranks.select("asker", "place"), "asker", "left")
        .groupBy("asker", "k")
        .agg(
            F.count_if(rank <= F.col("k")).alias("n_hits"),
            F.min(rank).alias("best_place"),
        )
        .join(
            scores.groupBy("asker").agg(F.count("*").alias("n_candidates")),
            "asker",
            "left",
        )
        .join(
            mentions.rows.groupBy("asker").agg(F.count("*").alias("n_mentioned")),
            "asker",
            "left",
        )
        .fillna(0, ["n_candidates", "n_mentioned"])
    )
    return join_balanced(request_params, metrics, ["asker", "k"]).select(
        "request_id",
        F.least("k", "n_candidates").alias("n_recommended"),
        "n_mentioned",
        "n_hits",
        "best_place",
    )


def user_similarity_batch(tweets: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``score`` and ``n_shared_words`` for each requested user pair. Both are 0 if a user is unknown."""
    requested_users = requests.select(
        F.explode(F.array("user_name", "other_name")).alias("user_name")
    ).distinct()
    encoded = encode_counts(
        join_balanced(tweets, requested_users, "user_name", "left_semi"),
        split_at_white_space,
    )
    pairs = stage(
        encoded.with_ids(requests, first="user_name", second="other_name").select(
            "request_id",
            F.least("first", "second").alias("a"),
            F.greatest("first", "second").alias("b"),
        )
    )
    scores = score_pairs(pack_word_bags(encoded.counts), pairs)
    results = join_balanced(pairs, scores, ["a", "b"]).select(
        "request_id", "score", "n_shared_words"
    )
    return requests.select("request_id").join(results, "request_id", "left").fillna(0)


def _build_scoring_counts(
    tweets: DataFrame, requesters: DataFrame
) -> tuple[DataFrame, Measured]:
    """Return the word counts needed for scoring, for all users and for the requesters respectively."""
    query_counts = measure(
        user_word_counts(
            join_balanced(
                tweets, requesters.select("user_name"), "user_name", "left_semi"
            )
        )
    )
    if not fits_broadcast(query_counts):
        return stage(user_word_counts(tweets)), query_counts
    # Filtering to the requesters' vocabulary bounds the rows per user, so each user can be scored in one task.
    shared_words = word_occurrences(repartition_small_input(tweets)).join(
        F.broadcast(query_counts.rows), "word", "left_semi"
    )
    return add_up(shared_words).repartition("user_name"), query_counts
