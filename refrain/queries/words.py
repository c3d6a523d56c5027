"""Word statistics for the tweets table."""

from pyspark.sql import DataFrame, SparkSession

from refrain.operators import words
from refrain.queries.common import (
    MOST_ACTIVE_USER,
    DEFAULT_USER,
    resolve_output_path,
    read_stored_tweets,
)
from refrain.sources.writers import write_table


def user_words(
    spark: SparkSession, data_dir: str, user: str = MOST_ACTIVE_USER
) -> DataFrame:
    """Return all words written by ``user``, including duplicates."""
    return words.user_words(read_stored_tweets(spark, data_dir), user)


def word_frequency(
    spark: SparkSession, data_dir: str, user: str = DEFAULT_USER, word: str = "na"
) -> DataFrame:
    """Count occurrences of ``word`` in tweets by ``user``."""
    return words.word_frequency(read_stored_tweets(spark, data_dir), user, word)


def user_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of per-user word counts."""
    return write_table(
        words.user_word_counts(read_stored_tweets(spark, data_dir)),
        resolve_output_path(spark, output),
    )


def word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics and the most frequent user for each word in the vocabulary."""
    return words.word_usage(words.user_word_counts(read_stored_tweets(spark, data_dir)))


def user_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word volume and vocabulary diversity for each user."""
    return words.user_vocabulary_profile(read_stored_tweets(spark, data_dir))


def approx_vocabulary_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct words per user."""
    return words.approx_vocabulary_per_user(read_stored_tweets(spark, data_dir))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the frequent words (heavy hitters) that dominate scores, without counting the full vocabulary."""
    return words.approx_frequent_words(read_stored_tweets(spark, data_dir), share)
