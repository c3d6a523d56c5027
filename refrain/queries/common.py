"""Shared defaults and helpers for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from refrain.plans.materialize import scratch_path
from refrain.sources.readers import read_table

# Default values for the queries' user parameters.
DEFAULT_USER = "ossimel_tarkuvin"
SECOND_USER = "brenuvi_kaldomir"
MOST_ACTIVE_USER = "plovarn_job_wire"


def read_stored_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or scratch_path(spark, "output")
