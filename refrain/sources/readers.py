"""Batch and streaming readers for stored tables and raw input files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from refrain import schemas
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import stage

# Column metadata marking line IDs that are generated at read time and can differ between runs.
_PER_RUN_METADATA = {"per_run": True}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its schema from ``schemas.TABLES``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines with the ``schemas.LINES`` schema.

    A path ending in ``.parquet`` is read as a table of previously ingested lines. Any other path is read as a
    text file, directory or glob, using each file's modification time as its export time.
    """
    if _is_parquet_path(path):
        return spark.read.schema(schemas.LINES).parquet(path)
    return with_line_ids(_with_file_metadata(spark.read.text(path)))


def stream_lines(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming equivalent of ``read_lines``. For text files, ``with_line_ids`` assigns IDs per micro-batch."""
    if _is_parquet_path(source_dir):
        return stream_table(spark, source_dir, schemas.LINES, files_per_batch)
    return _with_file_metadata(_stream_reader(spark, files_per_batch).text(source_dir))


def stream_table(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``source_dir``."""
    return _stream_reader(spark, files_per_batch).schema(schema).parquet(source_dir)


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add a unique ``line_id`` column if missing. IDs increase within each file but are not stable across runs."""
    if "line_id" in lines_df.columns:
        return lines_df
    return lines_df.select(
        F.monotonically_increasing_id().alias("line_id", metadata=_PER_RUN_METADATA),
        "*",
    )


def with_positions(lines_df: DataFrame) -> DataFrame:
    """Add ``file_order`` and ``line_id`` sort keys that are deterministic across runs and batch boundaries.

    Previously ingested lines are ordered by their existing IDs. Text files are ordered by name and their lines
    are numbered from 1, which requires materializing them once.
    """
    lines_df = with_line_ids(lines_df)
    if lines_df.schema["line_id"].metadata != _PER_RUN_METADATA:
        return lines_df.withColumn("file_order", F.lit(""))
    # Generated IDs are consecutive within each (file, task) split.
    split_keys = ["file_name", "task"]
    lines_df = stage(lines_df).withColumn("task", F.shiftright("line_id", 33))
    splits_df = lines_df.groupBy(split_keys).agg(
        F.max("line_id").alias("last_id"), F.count("*").alias("n_lines")
    )
    offset = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("task")
    ) - F.col("last_id")
    return join_balanced(
        lines_df, splits_df.select(*split_keys, offset.alias("shift")), split_keys
    ).select(
        (F.col("line_id") + F.col("shift")).alias("line_id"),
        *schemas.LINES.names[1:],
        F.col("file_name").alias("file_order"),
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at ``path`` without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path)
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files modified more than a week before the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("value").alias("raw_line"),
    )
