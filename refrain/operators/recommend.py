"""Recommend similar users to a single query user based on word overlap.

Results are ordered by score, then by name in code-point order, and never include the query user.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.words import has_word, split_at_spaces, split_at_white_space
from refrain.operators.overlap import score_contribution, overlap_scores, shared_items
from refrain.operators.words import require_user_tweets, word_occurrences
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import measure, stage
from refrain.plans.parallel import repartition_small_input
from refrain.plans.ranking import check_k, top_rows


def user_similarity(tweets: DataFrame, user: str, other_user: str) -> DataFrame:
    """Return one row with the two users' ``score``, tokenizing on whitespace; 0 if either user is unknown."""
    name = F.col("user_name")
    return (
        word_occurrences(
            tweets.where(name.isin(user, other_user)), split_at_white_space
        )
        .groupBy("word")
        .agg(
            F.least(F.count_if(name == user), F.count_if(name == other_user)).alias(
                "shared"
            )
        )
        .agg(F.coalesce(F.sum("shared"), F.lit(0)).alias("score"))
    )


def recommend_from_counts(counts: DataFrame, user: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` users who share a word with ``user``, from fully or partially aggregated word counts."""
    check_k(k)
    return _top_k_users(overlap_scores(counts, user), "score", k)


def recommend_users(
    tweets: DataFrame, user: str, k: int = 10, user_tweets: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` users who share a word with ``user``, tokenizing on spaces.

    The result is empty for an unknown user. Pass ``user_tweets`` to avoid scanning ``tweets`` for the user's rows.
    """
    check_k(k)
    user_words = word_occurrences(tweets if user_tweets is None else user_tweets)
    return _top_k_users(
        overlap_scores(
            word_occurrences(repartition_small_input(tweets)),
            user,
            given_bags=user_words,
        ),
        "score",
        k,
    )


def recommend_users_all(tweets: DataFrame, user: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` other users, including zero scores, tokenizing on whitespace. ``user`` must exist."""
    check_k(k)
    require_user_tweets(tweets, user)
    shared = shared_items(
        word_occurrences(repartition_small_input(tweets), split_at_white_space), user
    )
    zero_scores = tweets.where(F.col("user_name") != user).select(
        "user_name", F.lit(0).alias("score")
    )
    contributions = zero_scores.union(shared.select("user_name", score_contribution()))
    return _top_k_users(
        contributions.groupBy("user_name").agg(F.sum("score").alias("score")),
        "score",
        k,
    )


def recommend_users_normalized(tweets: DataFrame, user: str, k: int = 10) -> DataFrame:
    """Rank users by the weighted Jaccard ``similarity`` of their word counts, so volume alone doesn't dominate."""
    words = split_at_white_space(F.col("text"))
    query_size = (
        tweets.where(F.col("user_name") == user)
        .agg(F.sum(F.array_size(words)))
        .scalar()
    )
    tweets = repartition_small_input(tweets)
    other_tweets = tweets.where(F.col("user_name") != user)
    sizes = other_tweets.groupBy("user_name").agg(
        F.sum(F.array_size(words)).alias("size")
    )
    scores = overlap_scores(word_occurrences(tweets, split_at_white_space), user).join(
        sizes, "user_name"
    )
    similarity = F.col("score") / (query_size + F.col("size") - F.col("score"))
    return _top_k_users(
        scores.select("user_name", "score", similarity.alias("similarity")),
        "similarity",
        k,
    )


def recommend_users_rare_words(tweets: DataFrame, user: str, k: int = 10) -> DataFrame:
    """Rank users by ``weighted_score``, using the IDF weight ln(users with any word / users with this word).

    Scores are rounded to six decimals for sorting, so the ranking doesn't depend on summation order.
    """
    shared = stage(
        shared_items(
            word_occurrences(repartition_small_input(tweets), split_at_white_space),
            user,
        )
    )
    n_users = (
        tweets.where(has_word(F.col("text")))
        .agg(F.count_distinct("user_name"))
        .scalar()
    )
    n_users_with_word = F.col("count") + 1
    weights = (
        shared.groupBy("word")
        .count()
        .select("word", F.log(n_users / n_users_with_word).alias("weight"))
    )
    scores = (
        join_balanced(shared, weights, "word")
        .groupBy("user_name")
        .agg(F.sum(F.col("weight") * score_contribution()).alias("weighted_score"))
        .where(F.col("weighted_score") > 0)
    )
    return top_rows(scores, [F.round("weighted_score", 6).desc(), "user_name"], k)


def recommendation_shared_words(tweets: DataFrame, user: str, k: int = 10) -> DataFrame:
    """Break down each ``recommend_users`` score by word, with both users' counts and the ``contribution``."""
    top_k = measure(recommend_users(tweets, user, k).select("user_name", "place"))
    tweets = tweets.select("user_name", "text")
    relevant_tweets = join_balanced(tweets, top_k, "user_name", "left_semi").union(
        tweets.where(F.col("user_name") == user)
    )
    shared = shared_items(word_occurrences(relevant_tweets), user)
    return join_balanced(shared, top_k, "user_name", costly_left=True).select(
        "place",
        "user_name",
        "word",
        "n_given",
        F.col("n").alias("n_other"),
        score_contribution().alias("contribution"),
    )


def recommender_comparison(tweets: DataFrame, user: str) -> DataFrame:
    """Return the users whose score differs between tokenizing on spaces and on any whitespace."""
    tokenized = repartition_small_input(tweets).select(
        "user_name",
        split_at_spaces(F.col("text")).alias("pieces"),
        split_at_white_space(F.col("text")).alias("runs"),
    )
    # Most texts tokenize identically both ways; emit their words once and count them toward both scores.
    tokens_match = F.col("pieces") == F.col("runs")
    token_lists = F.stack(
        F.lit(2),
        "pieces",
        F.lit(1),
        tokens_match.cast("int"),
        F.when(~tokens_match, F.col("runs")),
        F.lit(0),
        F.lit(1),
    )
    bags = tokenized.select(
        "user_name", token_lists.alias("words", "n_space", "n_white")
    ).withColumn("word", F.explode("words"))
    scores = overlap_scores(
        bags, user, scores={"space_score": "n_space", "whitespace_score": "n_white"}
    )
    return scores.where(F.col("space_score") != F.col("whitespace_score"))


def recommendation_changes(
    tweets: DataFrame, new_tweets: DataFrame, user: str, k: int = 10
) -> DataFrame:
    """Report which users entered, stayed in or left the ``recommend_users`` results after adding ``new_tweets``."""
    existing_words = word_occurrences(repartition_small_input(tweets)).withColumn(
        "n_old", F.lit(1)
    )
    new_words = word_occurrences(repartition_small_input(new_tweets)).withColumn(
        "n_old", F.lit(0)
    )
    scores = stage(
        overlap_scores(
            existing_words.union(new_words),
            user,
            scores={"old_score": "n_old", "new_score": "n"},
        )
    )

    def rank_users(version: str) -> DataFrame:
        score_column = f"{version}_score"
        top_k = _top_k_users(
            scores.where(F.col(score_column) > 0).select("user_name", score_column),
            score_column,
            k,
        )
        return top_k.withColumnRenamed("place", f"{version}_place")

    change_type = (
        F.when(F.col("old_place").isNull(), "entered")
        .when(F.col("new_place").isNull(), "left")
        .otherwise("stayed")
    )
    return (
        rank_users("old")
        .join(rank_users("new"), "user_name", "full")
        .withColumn("movement", change_type)
    )


def _top_k_users(scores: DataFrame, score_column: str, k: int) -> DataFrame:
    return top_rows(scores, [F.desc(score_column), "user_name"], k)
