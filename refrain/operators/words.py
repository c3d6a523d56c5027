"""Word counts and vocabulary statistics per user.

Words and user names are compared without normalization. Rows with a null user are ignored, null text yields
no words, and counts cover all of a user's rows, including duplicates.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.sketches import estimate_distinct
from refrain.functions.words import Tokenizer, split_at_spaces, split_at_white_space
from refrain.operators.encoding import (
    aggregate_per_user,
    encode_counts,
    is_heavy_user,
    estimate_task_count,
    text_volume,
)
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import measure, save_with_totals, stage
from refrain.plans.parallel import (
    input_bytes,
    sketch_merge_salt,
    repartition_small_input,
)

# Inputs up to this size skip the extra pass that estimates the task count.
SMALL_INPUT_BYTES = 8 * 2**20


def word_occurrences(
    tweets: DataFrame, tokenizer: Tokenizer = split_at_spaces
) -> DataFrame:
    """Explode tweets into one row per word occurrence, with ``user_name``, ``word`` and ``n`` = 1."""
    words = F.explode(tokenizer(F.col("text"))).alias("word")
    return tweets.dropna(subset="user_name").select(
        "user_name", words, F.lit(1).alias("n")
    )


def add_up(counts: DataFrame) -> DataFrame:
    """Sum occurrences or partial counts into one row per user and word."""
    return counts.groupBy("user_name", "word").agg(F.sum("n").alias("n"))


def user_word_counts(
    tweets: DataFrame, tokenizer: Tokenizer = split_at_spaces
) -> DataFrame:
    """Return the occurrence count ``n`` for each user and word."""

    def count_words(df: DataFrame) -> DataFrame:
        return add_up(word_occurrences(df, tokenizer))

    if input_bytes(tweets) <= SMALL_INPUT_BYTES:
        return count_words(repartition_small_input(tweets))
    tweets = tweets.select("user_name", "text").dropna(subset="user_name")
    heavy_users, totals = save_with_totals(
        tweets.groupBy("user_name").agg(text_volume()),
        lambda users: measure(stage(users).where(is_heavy_user()).select("user_name")),
        volume=F.sum("volume"),
    )
    regular, heavy = (
        join_balanced(tweets, heavy_users, "user_name", how)
        for how in ("left_anti", "left_semi")
    )
    return aggregate_per_user(
        regular,
        heavy,
        count_words,
        estimate_task_count(tweets, totals["volume"]),
        "user_name",
    )


def require_user_tweets(tweets: DataFrame, user: str) -> DataFrame:
    """Return the tweets of ``user``. Raise if there are none, since that usually means a misspelled name."""
    user_tweets = tweets.where(F.col("user_name") == user)
    if user_tweets.isEmpty():
        raise ValueError(f"There are no tweets of the user {user!r}")
    return user_tweets


def user_words(tweets: DataFrame, user: str) -> DataFrame:
    """Return all words written by ``user``, tokenized on whitespace and including duplicates."""
    return word_occurrences(
        require_user_tweets(tweets, user), split_at_white_space
    ).select("word")


def word_frequency(tweets: DataFrame, user: str, word: str) -> DataFrame:
    """Return one row with the count ``n`` of ``word`` in the tweets of ``user``, tokenized on whitespace."""
    occurrences = word_occurrences(
        tweets.where(F.col("user_name") == user), split_at_white_space
    )
    return occurrences.agg(F.count_if(F.col("word") == word).alias("n"))


def word_usage(counts: DataFrame) -> DataFrame:
    """Aggregate ``user_word_counts`` into each word's total count, user count and top user."""
    top_user = F.min(F.struct((-F.col("n")).alias("minus_n"), "user_name"))
    return counts.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_users"),
        top_user.user_name.alias("top_user"),
        (-top_user.minus_n).alias("top_user_n"),
    )


def user_vocabulary_profile(tweets: DataFrame) -> DataFrame:
    """Return each user's top word and counts of tweets, words, distinct words and words exclusive to them."""
    encoded = encode_counts(tweets, split_at_white_space, hash_words=False)
    vocabulary = measure(
        encoded.counts.groupBy("user_id").agg(
            F.sum("n").alias("n_words"),
            F.count("*").alias("n_distinct_words"),
            F.max("n").alias("n"),
        )
    )
    # Spark uses a sort-based aggregate for min over strings, so filter to each user's most frequent words first.
    top_words = (
        join_balanced(
            encoded.counts,
            vocabulary.select("user_id", "n"),
            ["user_id", "n"],
            "left_semi",
        )
        .groupBy("user_id")
        .agg(F.min("word").alias("top_word"))
    )
    exclusive_counts = (
        encoded.counts.groupBy("word")
        .agg(F.count("*").alias("n_users"), F.min("user_id").alias("user_id"))
        .where(F.col("n_users") == 1)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_own_words"))
    )
    count_columns = ["n_words", "n_distinct_words", "n_own_words"]
    return (
        encoded.users.rows.join(vocabulary.rows, "user_id", "left")
        .join(top_words, "user_id", "left")
        .join(exclusive_counts, "user_id", "left")
        .fillna(0, count_columns)
        .select("user_name", "n_tweets", *count_columns, "top_word")
    )


def approx_vocabulary_per_user(tweets: DataFrame) -> DataFrame:
    """Return each user's exact word count and approximate distinct word count. Only sketches are merged."""
    return (
        word_occurrences(repartition_small_input(tweets), split_at_white_space)
        .groupBy("user_name")
        .agg(
            F.count("*").alias("n_words"),
            estimate_distinct("word").alias("approx_distinct_words"),
        )
    )


def approx_frequent_words(tweets: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Estimate counts for all words with a relative frequency of at least ``min_support``, and none below half of it.

    All rows are tokenized on spaces, including those with a null user. A single pass builds one frequent-items
    sketch per salt value. Their combined error is less than a quarter of ``min_support``, so a threshold at
    three quarters satisfies both guarantees.
    """
    max_items_tracked = math.ceil(12 / min_support)
    partial_counts, totals = save_with_totals(
        repartition_small_input(tweets)
        .select(sketch_merge_salt(), "text")
        .select("lane", F.explode(split_at_spaces(F.col("text"))).alias("word"))
        .groupBy("lane")
        .agg(
            F.expr(
                f"approx_top_k(word, {max_items_tracked}, {max_items_tracked})"
            ).alias("frequent"),
            F.count("*").alias("n_words"),
        ),
        n_words=F.sum("n_words"),
    )
    return (
        partial_counts.select(F.inline("frequent").alias("word", "approx_n"))
        .groupBy("word")
        .agg(F.sum("approx_n").alias("approx_n"))
        .where(F.col("approx_n") >= totals["n_words"] * min_support * 0.75)
    )
