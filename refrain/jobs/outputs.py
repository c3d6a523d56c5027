"""Shared helpers for batch jobs that write one output and quarantine rejected input."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from refrain.plans.parallel import run_concurrently
from refrain.sources.writers import check_replaceable, write_table

Result = TypeVar("Result")


def quarantine_path(output_path: str) -> str:
    return f"{output_path.rstrip('/')}_rejected"


def check_outputs(spark: SparkSession, output_path: str) -> None:
    for path in (output_path, quarantine_path(output_path)):
        check_replaceable(spark, path)


def write_with_quarantine(
    write_output: Callable[[], Result], rejected: DataFrame, output_path: str
) -> Result:
    """Run ``write_output`` to populate ``output_path`` while writing ``rejected`` unchanged to its quarantine path."""
    spark = rejected.sparkSession
    check_outputs(spark, output_path)
    result, _ = run_concurrently(
        spark, write_output, lambda: write_table(rejected, quarantine_path(output_path))
    )
    return result
