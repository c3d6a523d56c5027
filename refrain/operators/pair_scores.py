"""Exact overlap scores for a list of user pairs.

Joining the pairs to word counts would shuffle one row per pair and word. Instead, each user's words are
packed into sorted arrays. Each pair then shuffles one row, and the smaller user's words are looked up in
the larger user's array. Large vocabularies are sharded by word hash, so no single row or task has to hold
all the words of a high-volume user.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.plans.joins import select_broadcast_subset, fits_broadcast, join_balanced
from refrain.plans.materialize import (
    Measured,
    checkpoint,
    measure,
    row_bytes,
    save_with_totals,
    stage,
)
from refrain.plans.parallel import repartition_by_user_count

WORDS_PER_SHARD = 8192

# Maximum number of users whose shards are broadcast; the remaining shards use a shuffle join.
MAX_BROADCAST_USERS = 4096


@dataclass(frozen=True)
class WordBags:
    """Packed word counts, with one row in ``shards`` per ``user_id`` and ``shard``.

    Each shard holds its ``words`` in ascending order and their ``counts``. The leading ``shard_bits`` bits of
    a word determine its shard; ``sharded`` lists the users with nonzero ``shard_bits``.
    """

    shards: Measured
    sharded: Measured
    longest_shard: int


def pack_word_bags(counts: DataFrame) -> WordBags:
    """Pack encoded word counts into sorted arrays per user and shard."""
    shard_bits = (
        F.ceil(F.log2(F.col("count") / WORDS_PER_SHARD)).cast("int").alias("shard_bits")
    )
    large_vocabularies = (
        counts.groupBy("user_id").count().where(F.col("count") > WORDS_PER_SHARD)
    )
    sharded_users = measure(large_vocabularies.select("user_id", shard_bits))
    shards = (
        join_balanced(counts, sharded_users, "user_id", "left")
        .fillna({"shard_bits": 0})
        .groupBy("user_id", _shard_id(F.col("word")).alias("shard"), "shard_bits")
        .agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("entries"))
        .withColumns({"words": F.col("entries.word"), "counts": F.col("entries.n")})
        .drop("entries")
    )
    n_bytes = F.sum(row_bytes(shards.schema))
    longest = F.max(F.array_size("words"))
    checkpointed, totals = save_with_totals(
        shards, checkpoint, n_rows=F.count("*"), n_bytes=n_bytes, longest=longest
    )
    return WordBags(
        Measured(checkpointed, totals["n_rows"], totals["n_bytes"]),
        sharded_users,
        totals["longest"],
    )


def score_pairs(bags: WordBags, pairs: DataFrame) -> DataFrame:
    """Return ``score`` and ``n_shared_words`` for each distinct pair of user ids ``a`` <= ``b``.

    The words of ``b``, the lower-volume user, are shuffled to the shards of ``a``, unless ``a`` is in enough
    pairs for its shards to be broadcast. Pairs with no shared words may be omitted from the result.
    """
    lookup_shards = bags.shards.select(
        F.col("user_id").alias("a"), "shard", "words", "counts"
    )
    pairs = repartition_by_user_count(
        pairs.select("a", "b"), bags.shards.n_rows, "a", "b"
    ).distinct()
    if fits_broadcast(lookup_shards):
        return _score_probes(
            _build_probes(bags, pairs), lookup_shards, bags.longest_shard
        )
    pairs = stage(pairs)
    broadcast_shards = _select_broadcast_shards(lookup_shards, pairs)
    broadcast_flags = broadcast_shards.rows.select(
        "a", F.lit(True).alias("popular")
    ).distinct()
    probes = _build_probes(bags, pairs.join(F.broadcast(broadcast_flags), "a", "left"))
    broadcast_scores = _score_probes(
        probes.where("popular"), broadcast_shards, bags.longest_shard
    )
    return broadcast_scores.union(
        _score_probes(
            probes.where(F.col("popular").isNull()), lookup_shards, bags.longest_shard
        )
    )


def _select_broadcast_shards(lookup_shards: Measured, pairs: DataFrame) -> Measured:
    """Select all shards of the users with the most pairs relative to vocabulary size, up to the broadcast limit."""
    hot_keys = (
        pairs.groupBy("a")
        .count()
        .where(F.col("count") > 1)
        .orderBy(F.desc("count"), "a")
        .limit(MAX_BROADCAST_USERS)
    )
    sizes = lookup_shards.rows.groupBy("a").agg(
        F.sum(F.array_size("words")).alias("size")
    )
    costs = sizes.join(hot_keys, "a").select(
        "a", (F.col("size") / F.col("count")).alias("cost")
    )
    return select_broadcast_subset(
        join_balanced(lookup_shards.rows, costs, "a"), F.col("cost")
    ).select(*lookup_shards.rows.columns)


def _score_probes(
    probes: DataFrame, lookup_shards: Measured, longest_shard: int
) -> DataFrame:
    probe_words = join_balanced(probes, lookup_shards, ["a", "shard"]).select(
        "*", F.posexplode("b_words").alias("b_index", "word")
    )
    is_match = F.get("words", F.col("index")) == F.col("word")
    shared_count = F.least(
        F.get("counts", F.col("index")), F.get("b_counts", F.col("b_index"))
    )
    return (
        _binary_search_words(probe_words, longest_shard)
        .groupBy("a", "b")
        .agg(
            F.sum(F.when(is_match, shared_count).otherwise(0)).alias("score"),
            F.count_if(is_match).alias("n_shared_words"),
        )
    )


def _shard_id(word: Column) -> Column:
    bits = F.col("shard_bits")
    return F.when(bits > 0, F.call_function("shiftright", word, 64 - bits)).otherwise(0)


def _build_probes(bags: WordBags, pairs: DataFrame) -> DataFrame:
    """Return, for each pair, the ``b_words`` and ``b_counts`` to look up in each ``shard`` of ``a``."""
    probe_shards = bags.shards.select(F.col("user_id").alias("b"), "words", "counts")
    with_shard_bits = join_balanced(
        pairs,
        bags.sharded.select(F.col("user_id").alias("a"), "shard_bits"),
        "a",
        "left",
    )

    def get_shard_id_at(index: Column) -> Column:
        return _shard_id(F.get("words", index))

    # The words are sorted, so each shard's words form a contiguous run.
    length = F.array_size("words")
    start = F.col("start")
    run_starts = F.filter(
        F.sequence(F.lit(0), length - 1),
        lambda i: (i == 0) | (get_shard_id_at(i) != get_shard_id_at(i - 1)),
    )
    end = F.coalesce(F.get("starts", F.col("run") + 1), length)
    return (
        join_balanced(with_shard_bits, probe_shards, "b", costly_left=True)
        .withColumn(
            "starts",
            F.when(F.col("shard_bits") > 0, run_starts).otherwise(F.array(F.lit(0))),
        )
        .select("*", F.posexplode_outer("starts").alias("run", "start"))
        .select(
            *pairs.columns,
            get_shard_id_at(start).alias("shard"),
            *[
                F.slice(name, start + 1, end - start).alias(f"b_{name}")
                for name in ("words", "counts")
            ],
        )
    )


def _binary_search_words(rows: DataFrame, longest: int) -> DataFrame:
    """Add an ``index`` column with the position of ``word`` in the sorted ``words`` array, if present.

    Uses a binary search with one projection per step because Spark's built-in array searches are linear.
    Don't filter on ``index``: predicate pushdown would inline all steps into one huge expression.
    """
    rows = rows.withColumn("index", F.lit(0))
    for bit in reversed(range(longest.bit_length())):
        next_index = f"index + {2**bit}"
        rows = rows.withColumn(
            "index",
            F.expr(f"if(get(words, {next_index}) <= word, {next_index}, index)"),
        )
    return rows
