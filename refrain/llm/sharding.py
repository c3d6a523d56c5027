"""Partition a table into shards of bounded size using extendible hashing (Fagin et al., 1979).

A row's address is a hash of its key, and a bucket holds the addresses that share a prefix. Starting from a single
bucket, only buckets over the size limit split on their next bit. When rows are added, unaffected shards therefore
keep their names and contents.

A bucket's id is a leading 1 bit followed by its prefix, so the children of ``n`` are ``2n`` and ``2n + 1``. The
prefix-to-bucket directory has multiple levels, so that one deep bucket doesn't double the whole directory.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrain.plans.joins import join_balanced
from refrain.plans.materialize import Measured, measure, save_with_totals, stage

ADDRESS_BITS = 62
DEFAULT_SHARD_BYTES = 64 * 2**20

# Depth of the first level beyond what uniform buckets would need, and depth added by each subsequent level.
SPARE_BITS = 2
BITS_PER_LEVEL = 6


class DirectoryLevel(NamedTuple):
    """Maps each ``slot`` (a ``depth``-bit prefix) to its ``bucket``, with ``rows_per_page`` if the bucket overflows."""

    depth: int
    slots: Measured
    overflows: bool


def assign_shards(
    df: DataFrame,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    key: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Add or replace the ``shard`` column, whose value is "h" followed by the bits of the hash prefix.

    A row's ``size`` defaults to the byte length of its ``text``; null counts as 0. Only a single-row shard can
    exceed ``max_bytes``. Rows with the same key, including null, share a shard if they fit. Otherwise, since
    no hash bit can separate them, they go to overflow shards with the suffixes "-0", "-1" and so on. All rows
    and columns are preserved, and an empty table has no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size = F.octet_length("text") if size is None else size
    hashed = df.select(
        F.shiftrightunsigned(F.xxhash64(key), 64 - ADDRESS_BITS)
        .bitwiseOR(2**ADDRESS_BITS)
        .alias("address"),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("n_bytes"),
        F.struct("*").alias("row"),
        F.lit(None).alias("entry"),
    )
    levels = list(
        _build_shard_directory(hashed.select("address", "n_bytes"), max_bytes)
    )
    for level in levels:
        joined = join_balanced(
            hashed.withColumn("slot", _hash_prefix(level.depth)),
            level.slots,
            "slot",
            "left",
        )
        entry = F.when(F.col("bucket").isNotNull(), F.struct("bucket", "rows_per_page"))
        hashed = joined.select(
            "address", "row", F.coalesce("entry", entry).alias("entry")
        )

    shard_name = F.concat(
        F.lit("h"), F.substring(F.bin("entry.bucket"), 2, ADDRESS_BITS)
    )
    sharded = hashed.select("row", shard_name.alias("shard"), "entry.rows_per_page")
    if any(level.overflows for level in levels):
        fits = F.col("rows_per_page").isNull()
        sharded = (
            sharded.where(fits)
            .select("row", "shard")
            .union(_assign_overflow_pages(sharded.where(~fits)))
        )
    output_columns = [
        F.col("row")[column].alias(column)
        for column in df.columns
        if column.lower() != "shard"
    ]
    return sharded.select(*output_columns, "shard")


def write_shards(
    df: DataFrame,
    path: str,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    key: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Write each shard as one Parquet file, sorted by key, in ``path/shard=<name>`` and return the written data.

    ``path`` must not exist yet. See ``assign_shards`` for the other arguments.
    """
    sharded = assign_shards(df, max_bytes, key, size)
    sharded.repartition("shard").sortWithinPartitions("shard", key).write.partitionBy(
        "shard"
    ).parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _build_shard_directory(
    sizes: DataFrame, max_bytes: int
) -> Iterator[DirectoryLevel]:
    """Yield the directory levels. Each costs one aggregation over the sizes of the rows still unassigned."""
    pending, totals = save_with_totals(sizes, n_bytes=F.sum("n_bytes"))
    min_depth = 0
    depth = math.ceil(math.log2(max(totals["n_bytes"] / max_bytes, 1))) + SPARE_BITS
    while True:
        buckets, bucket_counts = save_with_totals(
            _split_buckets(pending, min_depth, depth, max_bytes),
            splitting=F.count_if("splits"),
            overflowing=F.count("rows_per_page"),
        )
        first_slot = F.expr(f"shiftleft(bucket, {depth} - depth)")
        n_slots = F.expr(f"shiftleft(1L, {depth} - depth)")
        slot = F.explode(F.sequence(first_slot, first_slot + (n_slots - 1))).alias(
            "slot"
        )
        slots = measure(
            buckets.where(~F.col("splits")).select(slot, "bucket", "rows_per_page")
        )
        yield DirectoryLevel(depth, slots, bucket_counts["overflowing"] > 0)
        if not bucket_counts["splitting"]:
            return
        pending = stage(
            join_balanced(
                pending.withColumn("slot", _hash_prefix(depth)),
                slots,
                "slot",
                "left_anti",
            )
        )
        min_depth = depth + 1
        depth = min(depth + BITS_PER_LEVEL, ADDRESS_BITS)


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets within the depth range, plus the buckets at ``max_depth`` that still need splitting."""
    agg_funcs = {"n_bytes": F.sum, "largest": F.max, "lowest": F.min, "highest": F.max}
    aggs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def needs_split(
        n_bytes: Column, min_address: Column, max_address: Column
    ) -> Column:
        return (n_bytes > max_bytes) & (min_address < max_address)

    rows = sizes.withColumns(
        {
            "largest": F.col("n_bytes"),
            "lowest": F.col("address"),
            "highest": F.col("address"),
        }
    )
    prefix_stats = rows.groupBy(_hash_prefix(max_depth).alias("cell")).agg(*aggs)
    ancestors = prefix_stats.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    tree = ancestors.groupBy(
        "depth", F.expr(f"shiftright(cell, {max_depth} - depth)").alias("bucket")
    ).agg(*aggs)

    siblings = Window.partitionBy(F.shiftright("bucket", 1))
    metrics = ("n_bytes", "lowest", "highest")
    flagged = tree.withColumns(
        {
            "splits": needs_split(*map(F.col, metrics)),
            "exists": (F.col("depth") == 0)
            | needs_split(*[agg_funcs[name](name).over(siblings) for name in metrics]),
        }
    )
    overflows = ~F.col("splits") & (F.col("n_bytes") > max_bytes)
    rows_per_page = F.when(
        overflows, F.expr(f"greatest({max_bytes} div largest, 1)")
    ).alias("rows_per_page")
    leaves = flagged.where(
        F.col("exists") & (~F.col("splits") | (F.col("depth") == max_depth))
    )
    return leaves.select("bucket", "depth", "splits", rows_per_page)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("address", ADDRESS_BITS - depth)


def _assign_overflow_pages(df: DataFrame) -> DataFrame:
    """Split buckets into pages by row number. Rows are numbered per partition so no task processes a whole bucket."""
    indexed = stage(
        df.withColumns(
            {"lane": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partition_counts = indexed.groupBy("shard", "lane").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    joined = join_balanced(
        indexed,
        partition_counts.select("shard", "lane", offset.alias("before")),
        ["shard", "lane"],
    )
    row_index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("shard", "lane").orderBy("place"))
        - 1
    )
    return joined.select(
        "row",
        F.concat_ws("-", "shard", F.floor(row_index / F.col("rows_per_page"))).alias(
            "shard"
        ),
    )
