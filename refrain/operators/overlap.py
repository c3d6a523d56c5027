"""Compute overlap scores: the sum, over items, of the minimum of two owners' counts.

Owners are usually users, and items are their words. The input bags (multisets) have a count per owner and
item, possibly spread over several rows, so both raw occurrences and stored partial counts are supported.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrain.plans.joins import select_broadcast_subset, fits_broadcast, join_salted
from refrain.plans.materialize import Measured, measure, stage
from refrain.plans.parallel import count_tasks, repartition_by_row_count, tasks_for_rows
from refrain.plans.ranking import top_rows_per_group

# Size of the hash bitmap used to prefilter rows when there are too many items to broadcast.
BITMAP_BITS = 2**26

# Approximate maximum number of (query user, owner) pairs aggregated by one task.
PAIRS_PER_TASK = 500_000


def shared_items(
    bags: DataFrame,
    query_owner: Any,
    owner: str = "user_name",
    item: Sequence[str] = ("word",),
    count_columns: Sequence[str] = ("n",),
    given_bags: DataFrame | None = None,
) -> DataFrame:
    """Return one row per other owner and item shared with ``query_owner``.

    Each count column ``n`` is paired with the query owner's count, ``n_given``. To save a full scan, pass
    ``given_bags``, a subset of ``bags`` that contains all rows of ``query_owner``.
    """
    item = list(item)
    given_bags = bags if given_bags is None else given_bags
    query_counts = (
        given_bags.where(F.col(owner) == query_owner)
        .groupBy(item)
        .agg(*[F.sum(n).alias(f"{n}_given") for n in count_columns])
    )
    other_bags = bags.where(F.col(owner) != query_owner)
    totals = [F.sum(n).alias(n) for n in count_columns]
    measured = measure(query_counts)
    if fits_broadcast(measured):
        # Join before aggregating so that unmatched items are never shuffled.
        return (
            other_bags.join(F.broadcast(measured.rows), item)
            .groupBy(owner, *query_counts.columns)
            .agg(*totals)
        )
    prefiltered = _prefilter_by_hash(other_bags, measured.rows, item)
    return join_salted(
        stage(prefiltered.groupBy(owner, *item).agg(*totals)), measured.rows, item
    )


def score_contribution(count_column: str = "n") -> Column:
    """Return the score contribution of one ``shared_items`` row."""
    return F.least(count_column, f"{count_column}_given")


def overlap_scores(
    bags: DataFrame,
    query_owner: Any,
    owner: str = "user_name",
    item: Sequence[str] = ("word",),
    scores: Mapping[str, str] | None = None,
    given_bags: DataFrame | None = None,
) -> DataFrame:
    """Return the ``score`` of every other owner who shares an item with ``query_owner``.

    To compute several scores in one pass, map each score name to its count column in ``scores``.
    """
    scores = scores or {"score": "n"}
    shared = shared_items(
        bags, query_owner, owner, item, list(scores.values()), given_bags
    )
    return shared.groupBy(owner).agg(
        *[F.sum(score_contribution(n)).alias(name) for name, n in scores.items()]
    )


def score_all_matches(
    counts: DataFrame, query_counts: Measured, owner: str = "user_name"
) -> DataFrame:
    """Return the ``score`` of each query user (``asker``) against every other owner who shares a word.

    ``counts`` has exactly one row per owner and ``word``; ``query_counts`` is its subset for the query users.
    If that subset can be broadcast, scores are computed within the existing partitions of ``counts``, which
    should ideally be partitioned by owner.
    """
    queries = query_counts.select(
        F.col(owner).alias("asker"), "word", F.col("n").alias("n_given")
    )
    is_other = F.col(owner) != F.col("asker")
    if fits_broadcast(queries):
        return _sum_match_scores(
            counts.join(F.broadcast(queries.rows), "word").where(is_other), owner
        )
    n_query_users = queries.rows.agg(F.approx_count_distinct("asker")).first()[0]
    n_owners = counts.agg(F.approx_count_distinct(owner)).first()[0]
    return score_queries(counts, queries, is_other, n_query_users * n_owners, owner)


def score_queries(
    counts: DataFrame,
    queries: Measured,
    pair_filter: Column,
    n_pairs: int,
    owner: str = "user_name",
) -> DataFrame:
    """Return the ``score`` of every (``asker``, owner) pair that shares a word and satisfies ``pair_filter``.

    ``queries`` has columns ``asker``, ``word`` and ``n_given``; if it is too large to broadcast, ``counts`` is
    scanned several times. ``n_pairs``, roughly query users times owners, is only used to size the tasks.

    A single common word would expose a task to nearly all pairs, so large pair counts are aggregated after
    repartitioning by owner. The most frequent query words are broadcast-joined after that repartition, and
    the remaining words are shuffle-joined by word before it.
    """
    spark = counts.sparkSession
    fits_one_task = n_pairs <= PAIRS_PER_TASK
    n_tasks = count_tasks(spark, n_pairs, PAIRS_PER_TASK)
    if fits_broadcast(queries):
        partitioned = (
            counts
            if fits_one_task
            else _filter_matching_counts(counts, queries.rows, pair_filter).repartition(
                n_tasks, owner
            )
        )
        return _sum_match_scores(
            partitioned.join(F.broadcast(queries.rows), "word").where(pair_filter),
            owner,
        )

    n_join_tasks = tasks_for_rows(spark, counts.count() + queries.n_rows)
    if fits_one_task:
        return _sum_match_scores(
            join_salted(counts, queries.rows, ["word"], n_tasks=n_join_tasks).where(
                pair_filter
            ),
            owner,
        )

    common_queries = _most_frequent_query_words(queries)
    common_words = F.broadcast(stage(common_queries.select("word").distinct()))
    rare_counts, rare_queries = (
        df.join(common_words, "word", "left_anti") for df in (counts, queries.rows)
    )
    rare_matches = (
        join_salted(rare_counts, rare_queries, ["word"], n_tasks=n_join_tasks)
        .where(pair_filter)
        .select(
            owner, F.col("asker").alias("_asker"), score_contribution().alias("_points")
        )
    )
    return (
        _filter_matching_counts(counts, common_queries, pair_filter)
        .unionByName(rare_matches, allowMissingColumns=True)
        .repartition(n_tasks, owner)
        .join(F.broadcast(common_queries), "word", "left")
        .where(F.col("_asker").isNotNull() | pair_filter)
        .groupBy(F.coalesce("_asker", "asker").alias("asker"), owner)
        .agg(F.sum(F.coalesce("_points", score_contribution())).alias("score"))
    )


def best_matches(
    counts: DataFrame, query_counts: Measured, k: int, owner: str = "user_name"
) -> DataFrame:
    """Return the top ``k`` results of ``score_all_matches`` per query user, breaking ties by ascending owner."""
    return top_rows_per_group(
        score_all_matches(counts, query_counts, owner),
        "asker",
        [F.desc("score"), owner],
        k,
    )


def _sum_match_scores(matches: DataFrame, owner: str) -> DataFrame:
    return matches.groupBy("asker", owner).agg(
        F.sum(score_contribution()).alias("score")
    )


def _filter_matching_counts(
    counts: DataFrame, queries: DataFrame, pair_filter: Column
) -> DataFrame:
    broadcast_queries = F.broadcast(queries.withColumnRenamed("word", "_word"))
    return counts.join(
        broadcast_queries, (F.col("word") == F.col("_word")) & pair_filter, "left_semi"
    )


def _most_frequent_query_words(queries: Measured) -> DataFrame:
    """Return all rows for the most frequent query words, taking as many words as fit in a broadcast."""
    inverse_frequency = 1 / F.sum("n_given").over(Window.partitionBy("word"))
    with_rarity = stage(
        repartition_by_row_count(queries.rows, queries.n_rows, "word").withColumn(
            "_rarity", inverse_frequency
        )
    )
    return select_broadcast_subset(with_rarity, F.col("_rarity")).rows.drop("_rarity")


def _prefilter_by_hash(
    df: DataFrame, query_items: DataFrame, item: Sequence[str]
) -> DataFrame:
    """Keep rows whose item is in ``query_items``, plus a few false positives from hash collisions."""
    bit_index = F.pmod(F.xxhash64(*item), F.lit(BITMAP_BITS))
    block_index = F.shiftright(bit_index, 6).alias("_place")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    bitmap = query_items.groupBy(block_index).agg(F.bit_or(bit_mask).alias("_bits"))
    with_bitmap = df.select("*", block_index).join(F.broadcast(bitmap), "_place")
    return with_bitmap.where(F.col("_bits").bitwiseAND(bit_mask) != 0).select(
        df.columns
    )
