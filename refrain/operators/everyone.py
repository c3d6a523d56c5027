"""Batch recommendations for all users. Text is tokenized on spaces.

Scoring all pairs of users is quadratic. However, a user's best matches are nearly always prolific users of
the same words, or the few users who share their rare words. Each word therefore yields its most prolific
users as candidates (``nominee``), and its score contribution is added to their partial score (``support``).
The most prolific users overall, the leaders, are candidates for all their words, so their partial scores
are already exact. Each user's best remaining candidates are then rescored on their full word counts.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.words import split_at_spaces
from refrain.operators.encoding import EncodedCounts, aggregate_per_user, encode_counts
from refrain.operators.overlap import score_all_matches
from refrain.operators.pair_scores import WordBags, pack_word_bags, score_pairs
from refrain.plans.joins import select_broadcast_subset, join_balanced
from refrain.plans.materialize import Measured, measure, stage
from refrain.plans.parallel import run_concurrently
from refrain.plans.ranking import check_k, top_rows_per_group

logger = logging.getLogger(__name__)

PAIR_COLUMNS = ["user_id", "nominee"]

# Number of users, sampled by name hash, whose exact recommendations are used to audit quality.
AUDIT_SAMPLE_SIZE = 128

# Probability that a single audit passes even though the mean quality over all users is too low.
AUDIT_SIGNIFICANCE_LEVEL = 0.001


def recommend_for_every_user(
    tweets: DataFrame, k: int = 10, min_quality: float = 0.85
) -> DataFrame:
    """Return ``k`` recommendations per user with exact scores; fewer only if fewer users share a word.

    The quality of a list is its total score divided by that of the optimal list. The mean quality over all
    users is at least ``min_quality``, tested at ``AUDIT_SIGNIFICANCE_LEVEL``. Until the audit passes, each
    iteration quadruples the candidate limit for the users whose lists may be below target and scores only
    the new pairs. In the worst case this converges to an exhaustive search.
    """
    check_k(k)
    if min_quality > 1:
        raise ValueError(
            f"No list has a quality above 1, but {min_quality} was asked for"
        )
    encoded = encode_counts(tweets, split_at_spaces)
    counts, candidate_limit, required_mean = (
        encoded.counts,
        k + 1,
        required_sample_mean(min_quality),
    )
    bags, baseline, candidates = run_concurrently(
        tweets.sparkSession,
        lambda: pack_word_bags(counts),
        lambda: _compute_audit_baseline(encoded, k),
        lambda: _generate_candidates(encoded, counts, candidate_limit),
    )
    scored = _with_exact_scores(candidates, bags, candidate_limit)
    while True:
        scored = stage(scored)
        recommendations = stage(_select_top_k(encoded, scored, k))
        quality = _mean_list_quality(recommendations, baseline)
        logger.info(
            "Lists from %d nominees per word have a quality of %.3f",
            candidate_limit,
            quality,
        )
        if quality >= required_mean or candidate_limit >= encoded.users.n_rows:
            return recommendations.drop("user_id")
        candidate_limit *= 4
        retry_counts = stage(
            join_balanced(
                counts,
                _find_users_below_bound(counts, recommendations, k, required_mean),
                "user_id",
                "left_semi",
            )
        )
        new_candidates = _generate_candidates(
            encoded, retry_counts, candidate_limit
        ).join(scored, PAIR_COLUMNS, "left_anti")
        scored = scored.union(
            _with_exact_scores(stage(new_candidates), bags, candidate_limit, scored)
        ).dropDuplicates(PAIR_COLUMNS)


def required_sample_mean(quality: float) -> float:
    """Return the sample mean required to pass an audit for the target ``quality``.

    If the true mean is below ``quality``, a sample exceeds this threshold with probability at most
    ``AUDIT_SIGNIFICANCE_LEVEL``. Uses the relative-entropy form of Hoeffding's bound, valid for values in [0, 1].
    """
    if not 0 < quality < 1:
        return quality
    means = np.linspace(quality, 1, 1000, endpoint=False)
    divergences = means * np.log(means / quality) + (1 - means) * np.log(
        (1 - means) / (1 - quality)
    )
    return float(
        means[AUDIT_SAMPLE_SIZE * divergences >= -np.log(AUDIT_SIGNIFICANCE_LEVEL)].min(
            initial=1
        )
    )


def _find_users_below_bound(
    counts: DataFrame, recommendations: DataFrame, k: int, required: float
) -> DataFrame:
    """Return users whose total score is below the ``required`` fraction of its upper bound.

    The bound assumes that each of the user's words is fully matched by up to ``k`` other users of that word.
    """
    users_per_word = counts.groupBy("word").count().where(F.col("count") > 1)
    n_matching = F.least(F.col("count") - 1, F.lit(k))
    upper_bounds = join_balanced(counts, users_per_word, "word").select(
        "user_id", F.col("n") * n_matching
    )
    shortfall_terms = recommendations.select(
        "user_id", (-F.col("score") / required).alias("shortfall")
    ).union(upper_bounds)
    return (
        shortfall_terms.groupBy("user_id")
        .agg(F.sum("shortfall").alias("shortfall"))
        .where(F.col("shortfall") > 0)
    )


def _generate_candidates(
    encoded: EncodedCounts, query_counts: DataFrame, candidate_limit: int
) -> DataFrame:
    """Return up to ``2 * candidate_limit`` candidates for each user in ``query_counts``.

    Any of the ``candidate_limit`` leaders who share a word rank first, followed by other users by partial score.
    """
    entries = F.collect_list(F.struct("user_id", "n"))
    inverted_index = measure(
        top_rows_per_group(encoded.counts, "word", ["user_id"], candidate_limit)
        .groupBy("word")
        .agg(entries.user_id.alias("nominees"), entries.n.alias("their_counts"))
        .where(F.array_size("nominees") > 1)
    )
    # Common words have full candidate lists of low user ids. Broadcast those and join them after the shuffle by user.
    broadcast_index = select_broadcast_subset(
        inverted_index.rows, F.array_max("nominees") / F.array_size("nominees") ** 2
    )

    def attach_rare_word_candidates(word_counts: DataFrame) -> DataFrame:
        common_words = F.broadcast(broadcast_index.rows.select("word"))
        rare_counts = word_counts.join(common_words, "word", "left_anti").where(
            F.lit(broadcast_index.n_rows < inverted_index.n_rows)
        )
        with_candidates = join_balanced(rare_counts, inverted_index, "word")
        return with_candidates.unionByName(
            word_counts.join(common_words, "word", "left_semi"),
            allowMissingColumns=True,
        )

    def sum_partial_scores(with_candidates: DataFrame) -> DataFrame:
        array_columns = ["nominees", "their_counts"]
        lookup = broadcast_index.rows.select(
            "word", *[F.col(name).alias(f"common_{name}") for name in array_columns]
        )
        return (
            with_candidates.join(F.broadcast(lookup), "word", "left")
            .withColumns(
                {name: F.coalesce(name, f"common_{name}") for name in array_columns}
            )
            .select("*", F.posexplode("nominees").alias("position", "nominee"))
            .where(F.col("user_id") != F.col("nominee"))
            .groupBy("user_id", "nominee")
            .agg(
                F.sum(F.least("n", F.get("their_counts", F.col("position")))).alias(
                    "support"
                )
            )
        )

    regular = attach_rare_word_candidates(query_counts.where(~F.col("busy")))
    skewed = attach_rare_word_candidates(query_counts.where(F.col("busy")))
    partial_scores = aggregate_per_user(
        regular, skewed, sum_partial_scores, encoded.n_tasks
    )
    leaders_first = [F.col("nominee") > candidate_limit, F.desc("support"), "nominee"]
    return stage(
        top_rows_per_group(
            partial_scores, "user_id", leaders_first, 2 * candidate_limit
        ).drop("place")
    )


def _with_exact_scores(
    candidates: DataFrame,
    bags: WordBags,
    candidate_limit: int,
    previous_scores: DataFrame | None = None,
) -> DataFrame:
    """Score each pair once and reuse it in both directions. A leader's partial score is already exact."""
    is_leader = F.col("nominee") <= candidate_limit
    scored = candidates.where(is_leader).toDF(*PAIR_COLUMNS, "score")
    unscored = candidates.where(~is_leader)
    if previous_scores is not None:
        reversed_scores = previous_scores.toDF(*reversed(PAIR_COLUMNS), "score")
        scored = scored.union(
            unscored.join(reversed_scores, PAIR_COLUMNS).drop("support")
        )
        unscored = unscored.join(reversed_scores, PAIR_COLUMNS, "left_anti")
    pairs = unscored.select(
        F.least(*PAIR_COLUMNS).alias("a"), F.greatest(*PAIR_COLUMNS).alias("b")
    )
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias(*PAIR_COLUMNS)
    return (
        score_pairs(bags, pairs)
        .select(both_directions, "score")
        .where(~is_leader)
        .union(scored)
    )


def _select_top_k(encoded: EncodedCounts, scored: DataFrame, k: int) -> DataFrame:
    named = encoded.with_names(scored, user_name="user_id", recommended_name="nominee")
    top_k = top_rows_per_group(
        named, "user_id", [F.desc("score"), "recommended_name"], k
    )
    return top_k.select("user_id", "user_name", "place", "recommended_name", "score")


def _compute_audit_baseline(encoded: EncodedCounts, k: int) -> Measured:
    sampled_users = encoded.users.bounding(
        encoded.users.rows.orderBy(F.xxhash64("user_name")).limit(AUDIT_SAMPLE_SIZE)
    )
    query_counts = measure(
        join_balanced(encoded.counts, sampled_users, "user_id", "left_semi")
    )
    regular = encoded.counts.where(~F.col("busy"))
    skewed = encoded.counts.where(F.col("busy"))
    matches = aggregate_per_user(
        regular,
        skewed,
        lambda df: score_all_matches(df, query_counts, "user_id"),
        encoded.n_tasks,
    )
    top_k = top_rows_per_group(matches, "asker", [F.desc("score"), "user_id"], k)
    return measure(
        top_k.groupBy(F.col("asker").alias("user_id")).agg(
            F.sum("score").alias("best_total")
        )
    )


def _mean_list_quality(recommendations: DataFrame, baseline: Measured) -> float:
    by_user = join_balanced(recommendations, baseline, "user_id").groupBy(
        "user_id", "best_total"
    )
    ratios = by_user.agg((F.sum("score") / F.col("best_total")).alias("ratio"))
    return ratios.agg(F.coalesce(F.avg("ratio"), F.lit(1.0))).first()[0]
