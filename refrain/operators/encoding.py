"""Word counts with integer-encoded users and words, for shuffle-heavy jobs.

User ids start at 1. Words are encoded as 64-bit hashes, so two distinct words collide
with probability 2^-64.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.words import Tokenizer
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import Measured, measure, save_with_totals, stage
from refrain.plans.parallel import count_tasks
from refrain.plans.ranking import number_rows

# Users with more text than this are heavy (``busy``). To avoid skew, their rows are never shuffled to a single task.
BUSY_USER_BYTES = 2 * 2**20

# Word counts use about 20x the memory of the source text, which adaptive query execution (AQE) can't predict.
TEXT_BYTES_PER_TASK = 4 * 2**20


@dataclass(frozen=True)
class EncodedCounts:
    """A user lookup table and per-user word counts, both with ``user_id`` and the heavy-user flag ``busy``.

    ``users`` also has ``user_name`` and ``n_tweets``; ``counts`` also has ``word`` and ``n``. The counts fit
    comfortably in memory when split into ``n_tasks`` partitions.
    """

    users: Measured
    counts: DataFrame
    n_tasks: int

    def with_names(self, rows: DataFrame, **names: str) -> DataFrame:
        """Look up user names: ``with_names(rows, user_a="a")`` adds ``user_a`` for the id in ``a``."""
        for name_col, id_col in names.items():
            rows = join_balanced(
                rows, self._users_as(id_col, name_col), id_col, costly_left=True
            )
        return rows

    def with_ids(self, rows: DataFrame, **ids: str) -> DataFrame:
        """Look up user ids by name (the inverse of ``with_names``), dropping rows with an unknown name."""
        for id_col, name_col in ids.items():
            rows = join_balanced(
                rows, self._users_as(id_col, name_col), name_col, costly_left=True
            )
        return rows

    def _users_as(self, id_col: str, name_col: str) -> Measured:
        return self.users.select(
            F.col("user_id").alias(id_col), F.col("user_name").alias(name_col)
        )


def encode_counts(
    tweets: DataFrame,
    tokenizer: Tokenizer,
    order_by_name: bool = False,
    hash_words: bool = True,
) -> EncodedCounts:
    """Count words per user. User ids are assigned by descending text volume, or by name if ``order_by_name``."""
    tweets = tweets.select("user_name", "text").dropna(subset="user_name")
    order = ["user_name"] if order_by_name else [F.desc("volume"), "user_name"]
    ranked_users = number_rows(
        tweets.groupBy("user_name").agg(text_volume(), F.count("*").alias("n_tweets")),
        order,
    )
    columns = [
        F.col("place").alias("user_id"),
        "user_name",
        "n_tweets",
        is_heavy_user(),
    ]
    users, totals = save_with_totals(
        ranked_users, lambda rows: measure(rows.select(columns)), volume=F.sum("volume")
    )
    n_tasks = estimate_task_count(tweets, totals["volume"])

    def count_words(texts: DataFrame) -> DataFrame:
        words = texts.select(
            "user_id", "busy", F.explode(tokenizer(F.col("text"))).alias("word")
        )
        word = F.xxhash64("word").alias("word") if hash_words else "word"
        return words.groupBy("user_id", "busy", word).agg(F.count("*").alias("n"))

    regular_df = join_balanced(tweets, users.where(~F.col("busy")), "user_name")
    heavy_df = join_balanced(tweets, users.where(F.col("busy")), "user_name")
    return EncodedCounts(
        users,
        stage(aggregate_per_user(regular_df, heavy_df, count_words, n_tasks)),
        n_tasks,
    )


def text_volume() -> Column:
    """Return an aggregate expression for the total text size in bytes, aliased as ``volume``."""
    return F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("volume")


def is_heavy_user() -> Column:
    return (F.col("volume") > BUSY_USER_BYTES).alias("busy")


def estimate_task_count(tweets: DataFrame, volume: int) -> int:
    """Estimate the number of tasks needed to count words in ``volume`` bytes of ``tweets``."""
    return (
        count_tasks(tweets.sparkSession, volume, TEXT_BYTES_PER_TASK)
        if volume > TEXT_BYTES_PER_TASK
        else 1
    )


def aggregate_per_user(
    regular_df: DataFrame,
    heavy_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    n_tasks: int,
    user: str = "user_id",
) -> DataFrame:
    """Apply an aggregation that explodes rows and then groups them within each user.

    Regular users are repartitioned by user first, which avoids shuffling the exploded rows and keeps each user's
    results co-located for later steps. Heavy users are pre-aggregated in their existing partitions.
    If the data fits in one task, the partition count is left to AQE.
    """
    partitioned_df = (
        regular_df.repartition(n_tasks, user)
        if n_tasks > 1
        else regular_df.repartition(user)
    )
    return aggregate(partitioned_df).union(aggregate(heavy_df))
