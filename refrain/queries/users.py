"""User similarity and recommendation queries based on word overlap."""

from pyspark.sql import DataFrame, SparkSession

from refrain.functions.fields import TWEET_LINES
from refrain.jobs.recommendations import (
    write_batch_recommendations,
    write_recommendations,
)
from refrain.operators import everyone, reach, recommend, requests, similar_users
from refrain.operators.parsing import parse_records
from refrain.operators.words import user_word_counts
from refrain.queries.common import (
    MOST_ACTIVE_USER,
    DEFAULT_USER,
    SECOND_USER,
    resolve_output_path,
    read_stored_tweets,
)
from refrain.sources.readers import read_table
from refrain.sources.writers import write_table


def recommend_job(
    spark: SparkSession,
    data_dir: str,
    user: str = DEFAULT_USER,
    k: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Write the top ``k`` users by word overlap with ``user``, computed from raw tweet lines."""
    return write_recommendations(
        read_table(spark, data_dir, "tweet_lines"),
        user,
        k,
        resolve_output_path(spark, output),
    )


def user_similarity(
    spark: SparkSession,
    data_dir: str,
    user: str = DEFAULT_USER,
    other: str = SECOND_USER,
) -> DataFrame:
    """Compute the word overlap between two users."""
    return recommend.user_similarity(read_stored_tweets(spark, data_dir), user, other)


def recommend_users(
    spark: SparkSession, data_dir: str, user: str = MOST_ACTIVE_USER, k: int = 10
) -> DataFrame:
    """Return the top ``k`` matches among users who share at least one word with ``user``."""
    return recommend.recommend_users(read_stored_tweets(spark, data_dir), user, k)


def recommend_from_counts(
    spark: SparkSession,
    data_dir: str,
    user: str = DEFAULT_USER,
    k: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Write per-user word counts for reuse and return the top ``k`` matches for ``user`` from that table."""
    counts_df = write_table(
        user_word_counts(read_stored_tweets(spark, data_dir)),
        resolve_output_path(spark, output),
    )
    return recommend.recommend_from_counts(counts_df, user, k)


def recommend_users_all(
    spark: SparkSession, data_dir: str, user: str = DEFAULT_USER, k: int = 1000
) -> DataFrame:
    """Return the top ``k`` matches for ``user`` among all other users, including those with no overlap."""
    return recommend.recommend_users_all(read_stored_tweets(spark, data_dir), user, k)


def recommend_users_normalized(
    spark: SparkSession, data_dir: str, user: str = DEFAULT_USER, k: int = 10
) -> DataFrame:
    """Return the top ``k`` matches for ``user``, normalizing overlap by both users' word counts."""
    return recommend.recommend_users_normalized(
        read_stored_tweets(spark, data_dir), user, k
    )


def recommend_users_rare_words(
    spark: SparkSession, data_dir: str, user: str = DEFAULT_USER, k: int = 10
) -> DataFrame:
    """Return the top ``k`` matches for ``user``, weighting rare words higher than common ones."""
    return recommend.recommend_users_rare_words(
        read_stored_tweets(spark, data_dir), user, k
    )


def recommendation_shared_words(
    spark: SparkSession, data_dir: str, user: str = SECOND_USER, k: int = 10
) -> DataFrame:
    """Return the shared words that contribute to each recommendation for ``user``."""
    return recommend.recommendation_shared_words(
        read_stored_tweets(spark, data_dir), user, k
    )


def recommender_comparison(
    spark: SparkSession, data_dir: str, user: str = DEFAULT_USER
) -> DataFrame:
    """Return the users whose scores differ between the two tokenizers."""
    return recommend.recommender_comparison(read_stored_tweets(spark, data_dir), user)


def recommendation_changes(
    spark: SparkSession, data_dir: str, user: str = SECOND_USER, k: int = 10
) -> DataFrame:
    """Return the recommendations added, retained and removed for ``user`` when incoming tweets are included."""
    incoming_df = parse_records(
        read_table(spark, data_dir, "tweet_lines"), TWEET_LINES
    ).accepted
    return recommend.recommendation_changes(
        read_stored_tweets(spark, data_dir), incoming_df, user, k
    )


def recommend_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all recommendation requests, each with its own user and ``k``."""
    requests_df = read_table(spark, data_dir, "recommend_requests")
    return write_batch_recommendations(
        read_stored_tweets(spark, data_dir),
        requests_df,
        resolve_output_path(spark, output),
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations by checking whether requesters mention the recommended users in incoming tweets."""
    incoming_df = parse_records(
        read_table(spark, data_dir, "tweet_lines"), TWEET_LINES
    ).accepted
    requests_df = requests.validate_requests(
        read_table(spark, data_dir, "recommend_requests")
    ).accepted
    return requests.recommendation_backtest(
        read_stored_tweets(spark, data_dir), incoming_df, requests_df
    )


def user_similarity_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word overlap for each requested user pair."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return requests.user_similarity_batch(
        read_stored_tweets(spark, data_dir), requests_df
    )


def recommend_for_every_user(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    min_quality: float = 0.85,
    output: str | None = None,
) -> DataFrame:
    """Write recommendations for all users, computing exact scores over a pruned candidate set."""
    recommendations_df = everyone.recommend_for_every_user(
        read_stored_tweets(spark, data_dir), k, min_quality
    )
    return write_table(recommendations_df, resolve_output_path(spark, output))


def recommendation_reach(
    spark: SparkSession, data_dir: str, user: str = DEFAULT_USER, k: int = 10
) -> DataFrame:
    """Return all users reachable from ``user`` in the recommendation graph."""
    return reach.recommendation_reach(read_stored_tweets(spark, data_dir), user, k)


def similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs with at least 70% word overlap."""
    return similar_users.similar_user_pairs(read_stored_tweets(spark, data_dir))


def approx_similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with at least 50% word overlap. The search is approximate and may miss a few pairs."""
    return similar_users.approx_similar_user_pairs(read_stored_tweets(spark, data_dir))


def similar_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users with highly similar word usage, such as reposting accounts."""
    return similar_users.similar_user_groups(read_stored_tweets(spark, data_dir))
