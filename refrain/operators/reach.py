"""Breadth-first search over the recommendation graph. Text is tokenized on spaces.

A user's total word count is an upper bound on their score. Each top-k list is therefore first computed
against the most prolific users (the leaders), and its k-th score becomes a pruning threshold: other users
are scored only if they have at least that many words. Leaders tend to be recommended to other leaders, so
the lists of recommended leaders are precomputed in a single pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.operators.overlap import best_matches, score_queries
from refrain.operators.words import user_word_counts
from refrain.plans.joins import fits_broadcast, join_balanced
from refrain.plans.materialize import Measured, measure, save_with_totals, stage
from refrain.plans.ranking import check_k, top_rows_per_group

LEADERS = 256


def recommendation_reach(tweets: DataFrame, user: str, k: int = 10) -> DataFrame:
    """Return all users reachable from ``user`` through exact top-``k`` recommendations.

    ``hops`` is the shortest path length, and ``reached_from`` is the predecessor on such a path whose name sorts
    first. Each iteration materializes only newly visited users, and no user's list is computed twice.
    """
    check_k(k)
    builder = _ExactListBuilder(tweets, k)
    name = F.col("user_name")
    user_exists = user in builder.leaders or not tweets.where(name == user).isEmpty()
    source = tweets.sparkSession.range(int(user_exists), numPartitions=1).select(
        F.lit(user).alias("user_name")
    )
    adjacency_lists = stage(builder.lists_of(source, ahead=True))
    visited = source.select(
        name, F.lit(0).alias("hops"), F.lit(None).cast("string").alias("reached_from")
    )
    frontier = adjacency_lists.where(name == user)
    hops = 1
    while True:
        edges = frontier.select(
            F.explode("targets").alias("user_name"), name.alias("reached_from")
        )
        frontier, frontier_stats = save_with_totals(
            edges.unionByName(visited.select(name, "hops"), allowMissingColumns=True)
            .unionByName(adjacency_lists, allowMissingColumns=True)
            .groupBy(name)
            .agg(
                *[
                    F.min(column).alias(column)
                    for column in ("hops", "reached_from", "targets")
                ]
            )
            .where(F.col("hops").isNull() & F.col("reached_from").isNotNull())
            .withColumn("hops", F.lit(hops)),
            n_users=F.count("*"),
            n_lists=F.count("targets"),
        )
        if not frontier_stats["n_users"]:
            return visited
        visited = visited.union(frontier.drop("targets"))
        hops = hops + 1
        if frontier_stats["n_lists"] < frontier_stats["n_users"]:
            pending_users = frontier.where(F.col("targets").isNull()).select(name)
            frontier = frontier.select(name, "targets").union(
                builder.lists_of(pending_users)
            )


class _ExactListBuilder:
    """Builds exact top-k lists as rows of a ``user_name`` and an array of ``targets``."""

    def __init__(self, tweets: DataFrame, k: int):
        self.k = k
        self.counts = stage(user_word_counts(tweets))
        self.sizes, totals = save_with_totals(
            self.counts.groupBy("user_name").agg(
                F.sum("n").alias("size"), F.count("*").alias("n_counts")
            ),
            lambda users: measure(users.drop("n_counts")),
            n_counts=F.sum("n_counts"),
        )
        self.n_counts = totals["n_counts"]
        top_users = self.sizes.rows.orderBy(F.desc("size"), "user_name").limit(LEADERS)
        self.leaders = [row.user_name for row in top_users.collect()]
        self.is_leader = F.col("user_name").isin(self.leaders)
        self.leading_counts = stage(self.counts.where(self.is_leader))

    def counts_of(self, users: Measured, how: str = "inner") -> DataFrame:
        return join_balanced(self.counts, users, "user_name", how, n_left=self.n_counts)

    def lists_of(self, users: DataFrame, ahead: bool = False) -> DataFrame:
        """Return the top-k lists for ``users``.

        If ``ahead`` is set, also precompute the lists of leaders in the initial top k of these users or any leader.
        """
        leaders = (
            self.sizes.where(self.is_leader & F.lit(ahead)).select("user_name").rows
        )
        query_counts = measure(
            self.counts_of(self.sizes.bounding(users.union(leaders)), "left_semi")
        )
        initial_top_k = stage(best_matches(self.leading_counts, query_counts, self.k))
        output_users = users.union(
            initial_top_k.where(F.lit(ahead)).select("user_name")
        )
        thresholds, threshold_stats = save_with_totals(
            initial_top_k.where(F.col("place") == self.k)
            .select("asker", "score", F.lit(False).alias("wanted"))
            .union(output_users.select("user_name", F.lit(0), F.lit(True)))
            .groupBy("asker")
            .agg(F.max("score").alias("floor"), F.max("wanted").alias("wanted"))
            .where("wanted"),
            measure,
            floor=F.min("floor"),
        )
        leader_scores = join_balanced(initial_top_k, thresholds, "asker").select(
            "asker", "user_name", "score"
        )
        scores = self.challenges(
            query_counts, thresholds, threshold_stats["floor"]
        ).union(leader_scores)
        top_k = top_rows_per_group(
            scores, "asker", [F.desc("score"), "user_name"], self.k
        )
        return (
            top_k.groupBy("asker")
            .agg(F.collect_list("user_name"))
            .toDF("user_name", "targets")
        )

    def challenges(
        self, query_counts: Measured, thresholds: Measured, min_threshold: int
    ) -> DataFrame:
        """Score the non-leaders whose total word count meets a query user's pruning threshold (``floor``)."""
        candidates = measure(
            self.sizes.rows.where(~self.is_leader & (F.col("size") >= min_threshold))
        )
        queries = query_counts.select(
            F.col("user_name").alias("asker"), "word", F.col("n").alias("n_given")
        )
        queries = measure(join_balanced(queries.rows, thresholds, "asker"))
        counts = (
            self.counts_of(candidates)
            if fits_broadcast(queries)
            else stage(self.counts_of(candidates))
        )
        pair_filter = (F.col("size") >= F.col("floor")) & (
            F.col("user_name") != F.col("asker")
        )
        return score_queries(
            counts, queries, pair_filter, thresholds.n_rows * candidates.n_rows
        )
