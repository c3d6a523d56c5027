"""Generate candidate user pairs for similarity scoring without an all-pairs comparison.

Both the exact and approximate searches take encoded counts and return distinct user id pairs with ``a`` < ``b``.

The exact search uses prefix filtering. Sort each user's word occurrences from rare to frequent. If two users share
``needed`` occurrences, the rarest is followed by at least ``needed - 1`` more for both users, the second by
``needed - 2``, and so on. The first few matches therefore fall in each user's prefix of rare words, which few
users share. Small users may have no rare words, so they are joined on pairs of frequent words instead. The
approximate search uses weighted MinHash, whose cost doesn't depend on word frequency.
"""

import math
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.arrays import slice_batches_by_rows, unpack_lists
from refrain.functions.minhash import weighted_minhash
from refrain.operators.encoding import EncodedCounts
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import Measured, measure, stage
from refrain.plans.parallel import repartition_by_row_count

# Words are ordered by frequency level. Each doubling of a word's user count is split into this many levels by hash.
LEVELS_PER_DOUBLING = 64

# A word or MinHash bucket shared by more than this many users is treated as a hot key.
CROWD = 200

# A user is small if linking to an equal-sized user requires a score below this. This bounds their word pair count.
SMALL_USER_SCORE_THRESHOLD = 40

HASHES_PER_BAND = 4


@dataclass(frozen=True)
class LinkRule:
    """Thresholds for linking two users: overlap score (``min_score``) and weighted Jaccard ``similarity``."""

    similarity: Fraction
    min_score: int = 10

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or self.min_score < 1:
            raise ValueError(
                "A link needs a similarity above 0 and up to 1, and a positive score"
            )

    def needed(self, size: Column, other_size: Column | None = None) -> Column:
        """Return the minimum score to link users with these word counts, or a lower bound without ``other_size``."""
        if other_size is None:
            total, ratio = size, self.similarity
        else:
            total = size + other_size
            ratio = self.similarity / (1 + self.similarity)
        return F.greatest(
            F.ceil(total * ratio.numerator / ratio.denominator), F.lit(self.min_score)
        )


def telling_words(encoded: EncodedCounts, sizes: DataFrame, rule: LinkRule) -> Measured:
    """Return the prefix of each user in ``sizes``: the rare words among which any linked user must have a match.

    ``remaining`` counts the user's occurrences of words that are at least as frequent as the row's word.
    ``upward`` flags the shorter prefix for links to users of equal or larger size, which require more overlap.
    ``word`` may also be the hash of a word pair, and ``slack`` is the amount by which such rows can undercount matches.
    """
    counts, is_heavy = encoded.counts, F.col("busy")
    level = F.floor(F.log2("count")) * LEVELS_PER_DOUBLING + F.pmod(
        "word", F.lit(LEVELS_PER_DOUBLING)
    )
    levels = (
        counts.groupBy("word")
        .count()
        .where(F.col("count") > 1)
        .select("word", level.alias("level"))
    )
    shared_words = stage(
        join_balanced(counts.select("user_id", "word", "n", is_heavy), levels, "word")
    )

    def prefix_condition(min_overlap: Column) -> Column:
        return (F.col("shareable") >= min_overlap) & _is_in_prefix(
            F.col("remaining"), min_overlap
        )

    def filter_to_prefix(df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id")
        size = F.col("size")
        return (
            df.withColumn(
                "remaining", F.sum("n").over(user_window.orderBy(F.desc("level")))
            )
            .withColumn("shareable", F.sum("n").over(user_window))
            .join(sizes, "user_id")
            .where(prefix_condition(rule.needed(size)))
            .select(
                *df.columns,
                "size",
                "remaining",
                prefix_condition(rule.needed(size, size)).alias("upward"),
            )
        )

    # For heavy users, run the windows over frequency levels (at most a few thousand) instead of individual words.
    regular_words, heavy_words = (
        shared_words.where(condition).drop("busy")
        for condition in (~is_heavy, is_heavy)
    )
    heavy_levels = filter_to_prefix(
        heavy_words.groupBy("user_id", "level").agg(F.sum("n").alias("n"))
    ).drop("n")
    prefixes = (
        filter_to_prefix(regular_words.repartition(encoded.n_tasks, "user_id"))
        .unionByName(join_balanced(heavy_words, heavy_levels, ["user_id", "level"]))
        .drop("level")
    )
    return _pair_frequent_words(measure(prefixes.withColumn("slack", F.lit(0))), rule)


def rare_word_candidates(prefixes: Measured, rule: LinkRule) -> DataFrame:
    """Return user pairs that share enough prefix words. There are no false negatives."""
    return _filter_by_prefix_matches(
        _join_on_prefix_words(prefixes.rows, prefixes, rule), rule
    )


def frequent_word_candidates(prefixes: Measured) -> DataFrame:
    """For each frequent prefix word, pair its lowest user id with each of its other users."""
    frequent = (
        prefixes.rows.groupBy("word")
        .agg(F.min("user_id").alias("a"), F.count("*").alias("n_users"))
        .where(F.col("n_users") > CROWD)
    )
    pairs = join_balanced(prefixes.rows, prefixes.bounding(frequent), "word").select(
        "a", F.col("user_id").alias("b")
    )
    return pairs.where(F.col("a") < F.col("b")).distinct()


def cross_component_candidates(
    prefixes: Measured, components: Measured, rule: LinkRule
) -> DataFrame:
    """Return the ``rare_word_candidates`` whose users belong to different connected ``components``.

    For each word, users in its largest component are never joined to each other, so a large group that is
    already connected takes linear rather than quadratic time.
    """
    roots = components.select(F.col("node").alias("user_id"), "root")
    labeled = stage(
        join_balanced(prefixes.rows, roots, "user_id", "left").withColumn(
            "root", F.coalesce("root", "user_id")
        )
    )
    largest_root = F.max_by("root", F.struct("count", "root")).alias("largest")
    largest = labeled.groupBy("word", "root").count().groupBy("word").agg(largest_root)
    flagged = measure(
        join_balanced(labeled, largest, "word").withColumn(
            "inside", F.col("root") == F.col("largest")
        )
    )
    in_largest = F.col("inside")
    matches = _join_on_prefix_words(
        flagged.rows.where(~in_largest), flagged, rule
    ).union(
        _join_on_prefix_words(
            flagged.rows.where(in_largest), flagged.where(~in_largest), rule
        )
    )
    return _filter_by_prefix_matches(
        matches.where(F.col("root_a") != F.col("root_b")), rule
    )


def minhash_candidates(
    shards: DataFrame, rule: LinkRule, recall: float
) -> tuple[DataFrame, DataFrame]:
    """Return pairs that share a MinHash LSH bucket. A pair at the threshold is found with probability ``recall``.

    Oversized buckets are not expanded into pairs. Their users are returned in a second DataFrame for the exact search.
    """
    band_match_prob = min(float(rule.similarity), 0.99) ** HASHES_PER_BAND
    n_bands = math.ceil(math.log1p(-recall) / math.log1p(-band_match_prob))
    hash_cols = [f"minimum_{i}" for i in range(HASHES_PER_BAND)]
    unsharded = _compute_minhash_bands(
        shards.where(F.col("shard_bits") == 0), n_bands, hash_cols
    )
    merged = (
        _compute_minhash_bands(
            shards.where(F.col("shard_bits") > 0), n_bands, hash_cols
        )
        .groupBy("user_id", "band")
        .agg(*[F.min(name).alias(name) for name in hash_cols])
    )
    buckets = measure(
        unsharded.union(merged).select(
            F.xxhash64("band", *hash_cols).alias("bucket"), "user_id"
        )
    )
    # Nearly all buckets contain a single user, so map-side aggregation before the shuffle would only waste memory.
    bucket_sizes = (
        repartition_by_row_count(buckets.rows, buckets.n_rows, "bucket")
        .groupBy("bucket")
        .count()
    )
    collisions = measure(
        join_balanced(buckets.rows, bucket_sizes.where(F.col("count") > 1), "bucket")
    )
    is_oversized = F.col("count") > CROWD
    left, right = (
        collisions.where(~is_oversized).select("bucket", F.col("user_id").alias(side))
        for side in "ab"
    )
    pairs = join_balanced(left.rows, right, "bucket").where(F.col("a") < F.col("b"))
    return (
        pairs.select("a", "b").distinct(),
        collisions.rows.where(is_oversized).select("user_id").distinct(),
    )


def _required_prefix_matches(min_overlap: Column) -> Column:
    """Return how many prefix occurrences a pair must share, set above the number expected by chance."""
    return F.least(F.floor(min_overlap / 20) + 2, min_overlap)


def _is_in_prefix(remaining: Column, min_overlap: Column) -> Column:
    return remaining > min_overlap - _required_prefix_matches(min_overlap)


def _pair_frequent_words(prefixes: Measured, rule: LinkRule) -> Measured:
    """Use pairs of frequent words instead of single ones as join keys for links involving a small user.

    Sharing ``e`` occurrences of frequent words yields at least ``e - 1`` shared pairs, where a repeated word pairs
    with itself. A link has at least two matching occurrences, so it is still detected with a slack of one.
    """
    frequent_words = measure(
        prefixes.rows.groupBy("word").count().where(F.col("count") > CROWD)
    )
    if not frequent_words.n_rows:
        return prefixes
    with_counts = stage(join_balanced(prefixes.rows, frequent_words, "word", "left"))
    size = F.col("size")
    is_frequent = F.col("count").isNotNull()
    can_match_small = rule.needed(size) < SMALL_USER_SCORE_THRESHOLD
    is_small = rule.needed(size, size) < SMALL_USER_SCORE_THRESHOLD
    # Keep single words when one shared occurrence is enough for a link, since there may be no shared pair.
    single_words = with_counts.where(
        ~is_frequent | ~is_small | (rule.needed(size) == 1)
    ).drop("count")

    words_to_pair = with_counts.where(is_frequent & can_match_small)
    left = F.col("one")
    right = F.col("other")
    word_pairs = (
        words_to_pair.groupBy("user_id", "size")
        .agg(
            F.collect_list(F.struct("word", "n", "remaining", "upward")).alias("words")
        )
        .withColumn("one", F.explode("words"))
        .withColumn("other", F.explode("words"))
        .where((left.word < right.word) | ((left.word == right.word) & (left.n > 1)))
        .select(
            "user_id",
            "size",
            F.xxhash64(left.word, right.word).alias("word"),
            F.when(left.word == right.word, left.n - 1).otherwise(1).alias("n"),
            F.least(left.remaining, right.remaining).alias("remaining"),
            (left.upward & right.upward & is_small).alias("upward"),
        )
    )
    join_keys = single_words.drop("slack").unionByName(word_pairs)
    user_slack = prefixes.bounding(
        words_to_pair.select("user_id", F.lit(1).alias("slack")).distinct()
    )
    return measure(
        join_balanced(
            join_keys, user_slack, "user_id", "left", costly_left=True
        ).fillna({"slack": 0})
    )


def _join_on_prefix_words(
    smaller: DataFrame, larger: Measured, rule: LinkRule
) -> DataFrame:
    """Join on prefix words, suffixing the smaller user's columns with _a and the larger user's with _b.

    The join key includes the larger user's log2 size bucket, which prunes pairs with very different sizes.
    """

    def suffix_columns(suffix: str) -> list[Column]:
        return [
            F.col(name).alias(name if name == "word" else name + suffix)
            for name in smaller.columns
        ]

    def size_bucket(size: Column) -> Column:
        return F.length(F.bin(size))

    size_a, size_b = F.col("size_a"), F.col("size_b")
    max_size_b = F.floor(
        size_a * rule.similarity.denominator / rule.similarity.numerator
    )
    left = smaller.where("upward").select(suffix_columns("_a"))
    left = left.withColumn(
        "band", F.explode(F.sequence(size_bucket(size_a), size_bucket(max_size_b)))
    )
    right = larger.select(*suffix_columns("_b"))
    right = replace(
        right,
        rows=right.rows.withColumn("word", F.xxhash64("word", size_bucket(size_b))),
    )
    joined = join_balanced(
        left.withColumn("word", F.xxhash64("word", "band")), right, "word"
    )
    return joined.where(
        (size_a < size_b)
        | ((size_a == size_b) & (F.col("user_id_a") < F.col("user_id_b")))
    )


def _filter_by_prefix_matches(matches: DataFrame, rule: LinkRule) -> DataFrame:
    min_overlap = F.col("needed")
    remaining = F.least("remaining_a", "remaining_b")
    slack = F.least("slack_a", "slack_b")
    return (
        matches.withColumn("needed", rule.needed(F.col("size_a"), F.col("size_b")))
        .where(_is_in_prefix(remaining, min_overlap))
        .groupBy(
            F.least("user_id_a", "user_id_b").alias("a"),
            F.greatest("user_id_a", "user_id_b").alias("b"),
            min_overlap,
        )
        .agg(
            (F.sum(F.least("n_a", "n_b")) + F.max(slack)).alias("evidence"),
            F.bool_or((remaining >= min_overlap) | (slack > 0)).alias("possible"),
        )
        .where(
            (F.col("evidence") >= _required_prefix_matches(min_overlap))
            & F.col("possible")
        )
        .select("a", "b")
    )


def _compute_minhash_bands(
    shards: DataFrame, n_bands: int, hash_cols: list[str]
) -> DataFrame:
    """Return one row of MinHash values per packed shard and band."""

    def compute_signatures(batches):
        for batch in slice_batches_by_rows(batches):
            counts = unpack_lists(batch["counts"]).values
            signatures = weighted_minhash(
                unpack_lists(batch["words"]), counts, n_bands * len(hash_cols)
            )
            users = np.repeat(batch["user_id"].to_numpy(), n_bands)
            bands = np.tile(np.arange(n_bands), len(batch))
            yield pa.record_batch(
                [users, bands, *signatures.reshape(len(users), -1).T],
                ["user_id", "band", *hash_cols],
            )

    schema = ", ".join(
        ["user_id bigint", "band bigint", *[f"{name} double" for name in hash_cols]]
    )
    return shards.mapInArrow(compute_signatures, schema)
