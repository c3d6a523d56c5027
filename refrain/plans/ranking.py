"""Number and rank rows without collecting an entire table or group into a single partition.

Each ranking function prepends a 1-based ``place`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrain.plans.joins import join_balanced
from refrain.plans.materialize import checkpoint, measure
from refrain.plans.parallel import input_bytes

Order = Sequence[Column | str]

# Maximum row count for a single-partition sort. Larger inputs use a distributed sort.
SHORT_LIST = 50_000

# Above this input size, skip materializing and counting the rows to check them against SHORT_LIST.
SMALL_INPUT_BYTES = 64 * 2**20

# For k up to this threshold, Spark limits each group to k rows per task before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def check_k(k: int) -> None:
    if k < 0:
        raise ValueError(f"k must not be negative, but is {k}")


def number_rows(rows: DataFrame, order_by: Order) -> DataFrame:
    """Sort the rows and assign consecutive row numbers. The result preserves the sort order.

    For large inputs, each range partition is numbered independently and offset by the preceding row counts.
    """
    if input_bytes(rows) <= SMALL_INPUT_BYTES:
        measured = measure(rows)
        if measured.n_rows <= SHORT_LIST:
            return _number_single_partition(measured.rows, order_by)
        rows = measured.rows
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(rows.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_partition"] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset_col = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col("_partition")
    ]
    return sorted_df.select((F.col("_id") + offset_col).alias("place"), *rows.columns)


def number_rows_per_group(
    rows: DataFrame, group_col: str, order_by: Order
) -> DataFrame:
    """Assign row numbers within each group. Large groups are sorted across tasks; null keys form one group."""
    numbered_df = number_rows(rows, [group_col, *order_by]).withColumn(
        "_group", F.struct(group_col)
    )
    group_starts_df = numbered_df.groupBy("_group").agg(F.min("place").alias("_start"))
    row_number = F.col("place") - F.col("_start") + 1
    return join_balanced(numbered_df, group_starts_df, "_group").select(
        row_number.alias("place"), *rows.columns
    )


def top_rows(rows: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows in sort order."""
    check_k(k)
    if k > SHORT_LIST:
        return _filter_top_k(number_rows(rows, order_by), k)
    return _filter_top_k(
        _number_single_partition(rows.orderBy(*order_by).limit(k), order_by), k
    )


def max_group_limit_k(rows: DataFrame) -> int:
    """Return the largest ``k`` for which ``top_rows_per_group`` avoids a global sort."""
    return int(rows.sparkSession.conf.get(GROUP_LIMIT_SETTING))


def top_rows_per_group(
    rows: DataFrame, group_col: str, order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group."""
    check_k(k)
    if k > max_group_limit_k(rows):
        return _filter_top_k(number_rows_per_group(rows, group_col, order_by), k)
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return _filter_top_k(rows.select(row_number.alias("place"), "*"), k)


def _number_single_partition(rows: DataFrame, order_by: Order) -> DataFrame:
    """Sort and number rows in a single partition, where monotonically increasing IDs are consecutive from 0."""
    row_number = F.monotonically_increasing_id() + 1
    return (
        rows.coalesce(1)
        .sortWithinPartitions(*order_by)
        .select(row_number.alias("place"), "*")
    )


def _filter_top_k(numbered_df: DataFrame, k: int) -> DataFrame:
    return numbered_df.where(F.col("place") <= k).withColumn(
        "place", F.col("place").cast("int")
    )
