"""Equi-joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.plans.materialize import Measured, measure, row_bytes, stage
from refrain.plans.parallel import tasks_for_rows

BROADCAST_LIMIT_SETTING = "spark.refrain.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Hash buckets per shuffle partition for skew detection, enough to keep buckets without hot keys small.
BUCKETS_PER_PARTITION = 32

# Target size of a hot key's salted slices, as a fraction of an average shuffle partition, and a row minimum.
SLICE_SHARE = 0.25
MIN_SLICE_ROWS = 64

# Maximum number of keys to push down to a scan as a filter.
MAX_PUSHDOWN_KEYS = 2000


def fits_broadcast(measured: Measured) -> bool:
    limit = measured.rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return measured.n_bytes <= int(limit)


def select_broadcast_subset(rows: DataFrame, cost: Column) -> Measured:
    """Select the rows of lowest positive ``cost`` that fit a broadcast. Collects four bins per doubling of cost."""
    cost_bin = F.floor(F.log2(cost) * 4)
    histogram = (
        rows.where(cost > 0)
        .groupBy(cost_bin)
        .agg(F.count("*"), F.sum(row_bytes(rows.schema)))
        .collect()
    )
    subset = Measured(rows.limit(0), 0, 0)
    for max_bin, n_rows, n_bytes in sorted(histogram):
        candidate = Measured(
            rows.where(cost_bin <= max_bin),
            subset.n_rows + n_rows,
            subset.n_bytes + n_bytes,
        )
        if not fits_broadcast(candidate):
            break
        subset = candidate
    return subset


def join_balanced(
    left: DataFrame,
    right: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
    costly_left: bool = False,
    n_left: int | None = None,
) -> DataFrame:
    """Use a broadcast join if the measured size of ``right`` allows it, otherwise a salted shuffle join.

    ``how`` is inner, left, left_semi or left_anti. Detecting hot keys takes an extra pass over ``left``;
    set ``costly_left`` to stage it instead of computing it twice. If ``n_left``, the row count of ``left``,
    is given, the shuffle is sized by row count, which assumes narrow rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not isinstance(right, Measured):
        right = measure(right)
    elif not right.exact and not fits_broadcast(right):
        right = measure(right.rows)
    if fits_broadcast(right):
        return left.join(F.broadcast(right.rows), keys, how)
    n_tasks = (
        None
        if n_left is None
        else tasks_for_rows(left.sparkSession, n_left + right.n_rows)
    )
    return join_salted(
        stage(left) if costly_left else left, right.rows, keys, how, n_tasks
    )


def filter_by_keys(table: DataFrame, lookup_keys: Measured, key: str) -> DataFrame:
    """Filter ``table`` to ``lookup_keys``. Small key sets are pushed down, skipping data if sorted by ``key``."""
    if lookup_keys.n_rows > MAX_PUSHDOWN_KEYS:
        return join_balanced(table, lookup_keys, key, "left_semi").select(table.columns)
    return table.where(
        F.col(key).isin([row[key] for row in lookup_keys.rows.select(key).collect()])
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    n_tasks: int | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to spread each over several tasks.

    Each row of a hot key is assigned a salt, and matching rows on the other side are replicated for every
    salt value. An inner join may salt both sides. Every matching pair is joined exactly once, so the result
    equals that of a plain join. Without ``n_tasks``, the session's settings determine the partition count.
    """
    if how in ("left_semi", "left_anti"):
        right = right.select(keys).distinct()
    n_partitions = n_tasks or int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_partitions * BUCKETS_PER_PARTITION))
    # Weighting by row size requires reading every column, so use row counts for the large side.
    left_hot_buckets = _hot_buckets(left, bucket, F.lit(1), n_partitions)
    right_hot_buckets = (
        _hot_buckets(right, bucket, row_bytes(right.schema), n_partitions)
        if how == "inner"
        else None
    )
    salt_columns = []
    if left_hot_buckets is not None:
        salt_columns.append("_left_slice")
        left, right = _salt_and_replicate(
            left, right, bucket, left_hot_buckets, salt_columns[-1]
        )
    if right_hot_buckets is not None:
        salt_columns.append("_right_slice")
        right, left = _salt_and_replicate(
            right, left, bucket, right_hot_buckets, salt_columns[-1]
        )
    if n_tasks:
        left, right = (
            side.repartition(n_tasks, *keys, *salt_columns) for side in (left, right)
        )
    # Force a sort-merge join so the optimizer doesn't broadcast either side based on a size estimate.
    return left.join(right.hint("merge"), keys + salt_columns, how).drop(*salt_columns)


def _hot_buckets(
    rows: DataFrame, bucket: Column, weight: Column, n_partitions: int
) -> DataFrame | None:
    """Return the skewed buckets with their slice counts, or None. Collects one row per bucket to the driver."""
    histogram = rows.groupBy(bucket).agg(F.count("*"), F.sum(weight)).toArrow()
    bucket_ids, counts, weights = (column.to_numpy() for column in histogram.columns)
    target_slices = weights / weights.sum() * n_partitions / SLICE_SHARE
    n_slices = np.ceil(np.minimum(target_slices, counts / MIN_SLICE_ROWS)).astype(
        np.int32
    )
    hot_buckets = pa.table({"_bucket": bucket_ids, "_slices": n_slices}).filter(
        n_slices > 1
    )
    return (
        rows.sparkSession.createDataFrame(hot_buckets) if hot_buckets.num_rows else None
    )


def _salt_and_replicate(
    skewed_side: DataFrame,
    other_side: DataFrame,
    bucket: Column,
    hot_buckets: DataFrame,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    def with_salt(rows: DataFrame, value: Column) -> DataFrame:
        bucketed = rows.withColumn("_bucket", bucket).join(
            F.broadcast(hot_buckets), "_bucket", "left"
        )
        return bucketed.select(*rows.columns, value.alias(salt_column))

    n_slices = F.coalesce("_slices", F.lit(1))
    # Hashing the partition id spreads out duplicate rows and, unlike a random salt, is stable across task retries.
    salt = F.pmod(F.hash(*skewed_side.columns, F.spark_partition_id()), n_slices)
    return with_salt(skewed_side, salt), with_salt(
        other_side, F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
