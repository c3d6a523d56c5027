"""Incrementally update word counts, recommendations and daily activity as tweet lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.fields import TWEET_LINES
from refrain.functions.words import split_at_white_space
from refrain.operators.parsing import parse_leniently, parse_records
from refrain.operators.words import add_up, user_word_counts, word_occurrences
from refrain.plans.joins import join_balanced, filter_by_keys
from refrain.plans.materialize import stage
from refrain.plans.parallel import run_concurrently
from refrain.plans.ranking import top_rows
from refrain.sources.readers import with_line_ids
from refrain.streaming.base import StreamJob

SECONDS_PER_DAY = 86_400


class UserWordCounts(StreamJob):
    """Maintain per-user word counts from raw tweet lines.

    Each batch appends only its own partial counts, which are summed on compaction or on read.
    """

    def apply(self, batch_df: DataFrame) -> None:
        tweets, rejected = parse_records(with_line_ids(batch_df), TWEET_LINES)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.store.append("counts", user_word_counts(tweets), add_up),
            lambda: self.store.append("rejected", rejected),
        )

    def result(self) -> DataFrame:
        return add_up(self.store.read("counts"))


class UserRecommendations(StreamJob):
    """Maintain the ``k`` users most similar to ``user`` from raw tweet lines.

    Each batch computes only score deltas. Scores never decrease, so the new top k comes from the previous
    top k and the users whose scores increased. All ``counts`` are retained, sorted by word, because any word
    can start contributing to scores once the target user first uses it.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, user: str, k: int = 10):
        super().__init__(spark, folder)
        self.user = user
        self.k = k

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _with_running_totals(
            word_occurrences(parse_records(stream_df, TWEET_LINES).accepted),
            "user_name",
            "word",
        )

    def apply(self, batch_df: DataFrame) -> None:
        total = F.max("total")
        updated_counts = batch_df.groupBy("user_name", "word").agg(
            (total - F.sum("n")).alias("before"), total.alias("n")
        )
        score_deltas = self.append_measured(
            "scores", _sum_scores(self._gains(stage(updated_counts))), _sum_scores
        )
        previous_scores = filter_by_keys(
            self.store.read("scores", like=score_deltas.rows), score_deltas, "user_name"
        )
        candidates = _sum_scores(previous_scores.union(score_deltas.rows)).union(
            self.store.read("best", like=previous_scores).drop("place")
        )
        scores = candidates.groupBy("user_name").agg(F.max("score").alias("score"))
        self.store.replace(
            "best", top_rows(scores, [F.desc("score"), "user_name"], self.k)
        )

    def result(self) -> DataFrame:
        return self.store.read("best")

    def _gains(self, updated_counts: DataFrame) -> DataFrame:
        """Store the updated word counts and return the resulting score deltas.

        The target user's updates are scored against other users' previous counts, then other users' updates
        against the target user's new counts.
        """
        is_target_user = F.col("user_name") == self.user
        other_updates, target_updates = run_concurrently(
            updated_counts.sparkSession,
            lambda: self.store.append(
                "counts",
                updated_counts.where(~is_target_user).orderBy("word"),
                _latest_counts,
            ),
            lambda: self.append_measured(
                "vocabulary", updated_counts.where(is_target_user), _latest_counts
            ),
        )
        other_counts = _latest_counts(
            filter_by_keys(
                self.store.read("counts", like=other_updates), target_updates, "word"
            )
        )
        target_counts = _latest_counts(
            self.store.read("vocabulary", like=other_updates).union(target_updates.rows)
        )
        count_cap = F.col("n").alias("ceiling")
        joined = join_balanced(
            other_counts.select("user_name", "word", count_cap),
            target_updates.select("word", "before", "n"),
            "word",
        )
        joined = joined.unionByName(
            join_balanced(
                other_updates, target_counts.select("word", count_cap), "word"
            )
        )
        score_delta = F.least("n", "ceiling") - F.least("before", "ceiling")
        return joined.where(score_delta > 0).select(
            "user_name", score_delta.alias("score")
        )


class DailyActivity(StreamJob):
    """Count tweets, rejected lines, words and exact distinct users per UTC export day from raw tweet lines.

    The state store tracks each user's line count per day. A user is new for that day when their count in
    the batch equals their running total.
    """

    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Rejected lines are counted under a null user. The date is independent of the session time zone.
        export_day = F.date_from_unix_date(
            F.floor(F.unix_seconds("exported_at") / SECONDS_PER_DAY).cast("int")
        )
        lines = parse_leniently(stream_df, TWEET_LINES, ["user_name", "text"]).select(
            export_day.alias("export_day"),
            F.when(F.col("text").isNotNull(), F.col("user_name")).alias("user_name"),
            F.array_size(split_at_white_space(F.col("text"))).alias("n_words"),
            F.lit(1).alias("n"),
        )
        return _with_running_totals(lines, "export_day", "user_name")

    def apply(self, batch_df: DataFrame) -> None:
        user_aggs = [F.sum(name).alias(name) for name in ("n", "n_words", "total")]
        is_valid = F.col("user_name").isNotNull()
        n_lines = F.col("n")
        deltas = (
            batch_df.groupBy("export_day", "user_name")
            .agg(*user_aggs)
            .select(
                "export_day",
                F.when(is_valid, n_lines).alias("n_tweets"),
                F.when(~is_valid, n_lines).alias("n_rejected"),
                "n_words",
                (is_valid & (n_lines == F.col("total")))
                .cast("bigint")
                .alias("n_users"),
            )
        )
        daily_aggs = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in deltas.columns[1:]
        ]
        daily_totals = (
            self.store.read("days", like=deltas)
            .union(deltas)
            .groupBy("export_day")
            .agg(*daily_aggs)
        )
        self.store.replace("days", daily_totals)

    def result(self) -> DataFrame:
        return self.store.read("days")


def _with_running_totals(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Return each batch's rows plus one row per updated key with the running ``total`` of ``n`` across batches."""
    return stream_df.unionByName(
        stream_df.groupBy(*keys).agg(F.sum("n").alias("total")),
        allowMissingColumns=True,
    )


def _latest_counts(counts: DataFrame) -> DataFrame:
    merged_counts = counts.groupBy("user_name", "word").agg(
        F.min("before").alias("before"), F.max("n").alias("n")
    )
    return merged_counts.orderBy("word")


def _sum_scores(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy("user_name")
        .agg(F.sum("score").alias("score"))
        .orderBy("user_name")
    )
