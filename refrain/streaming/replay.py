"""Read a stored table as a stream to backfill a streaming job or compare it with its batch equivalent."""

import math

from pyspark.sql import DataFrame, SparkSession

from refrain.plans.materialize import scratch_path
from refrain.sources.readers import read_table, stream_table, table_path


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Stream all rows of a table, unchanged, in approximately ``n_batches`` micro-batches.

    A file cannot span micro-batches, so a table with too few files is first repartitioned into a scratch copy.
    """
    df = read_table(spark, data_dir, table_name)
    source_dir = table_path(data_dir, table_name)
    n_files = len(df.inputFiles())
    if n_files < max(n_batches, 2):
        source_dir = scratch_path(spark, table_name)
        n_files = n_batches * max(df.rdd.getNumPartitions(), 1)
        df.repartition(n_files).write.parquet(source_dir)
    return stream_table(spark, source_dir, df.schema, math.ceil(n_files / n_batches))
