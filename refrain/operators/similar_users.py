"""Find users with similar word usage, tokenizing on whitespace.

A pair's ``score`` is its word overlap. Its ``similarity`` is the weighted Jaccard index: the score divided
by the union size, which is the sum of both users' word totals minus the score. Users with identical word
counts are deduplicated to a single representative before the search.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.words import split_at_white_space
from refrain.operators.candidates import (
    LinkRule,
    cross_component_candidates,
    frequent_word_candidates,
    minhash_candidates,
    rare_word_candidates,
    telling_words,
)
from refrain.operators.encoding import EncodedCounts, encode_counts
from refrain.operators.pair_scores import WordBags, pack_word_bags, score_pairs
from refrain.plans.components import connected_components
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import Measured, measure, stage
from refrain.plans.parallel import repartition_by_user_count

HIGH_SIMILARITY_RULE = LinkRule(Fraction(7, 10))
MODERATE_SIMILARITY_RULE = LinkRule(Fraction(1, 2))


@dataclass(frozen=True)
class _EligibleUsers:
    """Users with enough words to be linked. ``members`` has ``user_id``, ``representative`` and ``size``."""

    encoded: EncodedCounts
    members: Measured
    rule: LinkRule

    @property
    def representatives(self) -> Measured:
        return self.members.where(F.col("user_id") == F.col("representative")).select(
            "user_id", "size"
        )

    def telling_words(self, user_ids: DataFrame | None = None) -> Measured:
        sizes = self.representatives.rows
        return telling_words(
            self.encoded,
            sizes if user_ids is None else sizes.join(user_ids, "user_id"),
            self.rule,
        )

    def bags_of(self, users: Measured) -> WordBags:
        return pack_word_bags(
            join_balanced(self.encoded.counts, users, "user_id", "left_semi")
        )

    def links_among(
        self, candidates: DataFrame, bags: WordBags | None = None
    ) -> DataFrame:
        """Score candidate pairs on their full word counts and keep those that satisfy the link rule."""
        if bags is None:
            candidates = stage(candidates)
            candidate_users = candidates.select(
                F.explode(F.array("a", "b")).alias("user_id")
            ).distinct()
            bags = self.bags_of(measure(candidate_users))
        scored = score_pairs(bags, candidates)
        for side in "ab":
            sizes = self.members.select(
                F.col("user_id").alias(side), F.col("size").alias(f"size_{side}")
            )
            scored = join_balanced(scored, sizes, side, costly_left=True)
        score = F.col("score")
        size_a = F.col("size_a")
        size_b = F.col("size_b")
        return scored.where(score >= self.rule.needed(size_a, size_b)).select(
            "a", "b", score, (score / (size_a + size_b - score)).alias("similarity")
        )

    def named_pairs(self, links: DataFrame) -> DataFrame:
        """Expand links between representatives into user name pairs, including pairs of identical users."""
        self_links = (
            self.members.rows.where(F.col("user_id") != F.col("representative"))
            .select("representative", "size")
            .distinct()
            .select("representative", "representative", "size", F.lit(1.0))
        )
        members_a, members_b = (
            self.members.select(
                F.col("representative").alias(side),
                F.col("user_id").alias(f"member_{side}"),
            )
            for side in "ab"
        )
        expanded_a = join_balanced(
            links.union(self_links), members_a, "a", costly_left=True
        )
        expanded_a = repartition_by_user_count(
            expanded_a, self.members.n_rows, "member_a"
        )
        is_canonical_pair = (F.col("a") != F.col("b")) | (
            F.col("member_a") < F.col("member_b")
        )
        pairs = join_balanced(expanded_a, members_b, "b", costly_left=True).where(
            is_canonical_pair
        )
        return self.encoded.with_names(pairs, one="member_a", other="member_b").select(
            F.least("one", "other").alias("user_a"),
            F.greatest("one", "other").alias("user_b"),
            "score",
            "similarity",
        )


def similar_user_pairs(
    tweets: DataFrame, rule: LinkRule = HIGH_SIMILARITY_RULE
) -> DataFrame:
    """Return each pair that satisfies ``rule`` exactly once, with ``user_a`` < ``user_b``."""
    eligible = _find_eligible_users(tweets, rule)
    candidates = rare_word_candidates(eligible.telling_words(), rule)
    return eligible.named_pairs(eligible.links_among(candidates))


def approx_similar_user_pairs(
    tweets: DataFrame, rule: LinkRule = MODERATE_SIMILARITY_RULE, recall: float = 0.99
) -> DataFrame:
    """Find similar pairs with MinHash, for thresholds so low that exact search would join on common words.

    Every returned pair satisfies ``rule`` and has an exact score. A pair is found with a probability of at
    least ``recall``, increasing with its similarity. Identical users are always found.
    """
    eligible = _find_eligible_users(tweets, rule)
    bags = eligible.bags_of(eligible.representatives)
    candidates, hot_bucket_users = minhash_candidates(bags.shards.rows, rule, recall)
    if not hot_bucket_users.isEmpty():
        candidates = candidates.union(
            rare_word_candidates(eligible.telling_words(hot_bucket_users), rule)
        )
    return eligible.named_pairs(eligible.links_among(candidates, bags))


def similar_user_groups(
    tweets: DataFrame, rule: LinkRule = HIGH_SIMILARITY_RULE
) -> DataFrame:
    """Label each user with the smallest user name and the size of their connected component."""
    eligible = _find_eligible_users(tweets, rule)
    roots = _connect_representatives(eligible).select(
        F.col("node").alias("representative"), "root"
    )
    member_roots = join_balanced(eligible.members.rows, roots, "representative", "left")
    user_roots = stage(
        eligible.encoded.users.rows.join(member_roots, "user_id", "left").select(
            "user_name", F.coalesce("root", "representative", "user_id").alias("root")
        )
    )
    groups = user_roots.groupBy("root").agg(
        F.min("user_name").alias("group_name"), F.count("*").alias("group_size")
    )
    return join_balanced(user_roots, groups, "root").drop("root")


def _find_eligible_users(tweets: DataFrame, rule: LinkRule) -> _EligibleUsers:
    """Find users with enough words, detecting identical word counts by an order-independent 128-bit digest."""
    encoded = encode_counts(tweets, split_at_white_space)
    digest = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "word", "n")) for seed in range(2)]
    )
    user_digests = measure(
        encoded.counts.groupBy("user_id")
        .agg(F.sum("n").alias("size"), digest.alias("digest"))
        .where(F.col("size") >= rule.min_score)
    )
    duplicate_digests = user_digests.bounding(
        user_digests.rows.groupBy("digest")
        .agg(F.min("user_id").alias("first"), F.count("*").alias("n_users"))
        .where(F.col("n_users") > 1)
    )
    members = join_balanced(
        user_digests.rows, duplicate_digests, "digest", "left"
    ).select("user_id", F.coalesce("first", "user_id").alias("representative"), "size")
    return _EligibleUsers(encoded, measure(members), rule)


def _connect_representatives(eligible: _EligibleUsers) -> Measured:
    """Find the link graph's connected components, merging dense clusters first to avoid enumerating their pairs."""
    blocking_words = eligible.telling_words()
    star_candidates = measure(frequent_word_candidates(blocking_words))
    if not star_candidates.n_rows:
        return connected_components(
            eligible.links_among(rare_word_candidates(blocking_words, eligible.rule))
        )
    clusters = connected_components(eligible.links_among(star_candidates.rows))
    cross_cluster_links = eligible.links_among(
        cross_component_candidates(blocking_words, clusters, eligible.rule)
    )
    return connected_components(
        cross_cluster_links.select("a", "b").union(clusters.rows)
    )
