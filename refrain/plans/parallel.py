"""Parallelism helpers: repartition small inputs and run independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Input below TINY_INPUT_BYTES has at most one row group; above TARGET_BYTES_PER_CORE, enough for every core.
TINY_INPUT_BYTES = 8 * 2**20
TARGET_BYTES_PER_CORE = 128 * 2**20

USERS_PER_TASK = 2000
ROWS_PER_TASK = 1_000_000


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Each Parquet row group is read by one task, so a table with few row groups leaves most cores idle. Input
    that already has enough parallelism is returned unchanged, without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > cores * TARGET_BYTES_PER_CORE:
        return rows
    if (
        estimated_bytes > TINY_INPUT_BYTES
        and rows.select(F.spark_partition_id()).distinct().count() > cores / 2
    ):
        return rows
    return rows.repartition(cores)


def input_bytes(rows: DataFrame) -> int:
    """Return the estimated total size of the sources in the query plan of ``rows``."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def repartition_by_user_count(rows: DataFrame, n_users: int, *keys: str) -> DataFrame:
    """Repartition based on user count. AQE would coalesce small but compute-heavy rows into too few tasks."""
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, n_users // USERS_PER_TASK
    )
    return rows.repartition(
        min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        *keys,
    )


def count_tasks(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return a task count that splits ``amount`` below ``per_task``, using all cores unless tasks would be tiny."""
    return (
        max(
            amount // per_task,
            min(amount * 16 // per_task, spark.sparkContext.defaultParallelism - 1),
        )
        + 1
    )


def tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    return count_tasks(spark, n_rows, ROWS_PER_TASK)


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition narrow rows based on row count. AQE uses their compressed size, which is far smaller."""
    return rows.repartition(tasks_for_rows(rows.sparkSession, n_rows), *keys)


def sketch_merge_salt(n_salts: int = 256) -> Column:
    """Return a salt column for merging sketches in two stages, so that no single task receives all of them."""
    return (F.spark_partition_id() % n_salts).alias("lane")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
