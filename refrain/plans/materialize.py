"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from refrain.session import settings
from refrain.sources.location import Location

Save = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths allocated within the innermost ``temporary_scratch`` block, if there is one.
_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_paths", default=None
)


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its row count and in-memory size. Unless ``exact``, both are upper bounds."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    exact: bool = True

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns, keeping the size statistics."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> "Measured":
        return self.bounding(self.rows.where(condition))

    def bounding(self, rows: DataFrame) -> "Measured":
        """Reuse these statistics as upper bounds for ``rows``, which must not have more or wider rows."""
        return replace(self, rows=rows, exact=False)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="refrain-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
        return shared_folder(spark)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{shared_folder(spark)}/refrain-{label}-{uuid.uuid4().hex}"
    if (tracked_paths := _temporary_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written in this block on exit, invalidating any DataFrames that read them."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            Location(spark, path).remove()


def temporary_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, delete shuffle files after each action instead of waiting for garbage collection."""
    return settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


class ScratchTable:
    """A table in the shared directory that holds state between iterations. Only the latest ``rows`` are stored."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = None
        self.rows = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        path = scratch_path(self._spark, "stage")
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        self.drop()
        self._path, self.rows = path, self._spark.read.schema(rows.schema).parquet(path)
        return self.rows

    def drop(self) -> None:
        if self._path:
            Location(self._spark, self._path).remove()
        self._path, self.rows = None, None


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, truncating the lineage."""
    return ScratchTable(rows.sparkSession).save(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning and ordering. Faster than ``stage`` for long arrays.

    Avoid in loops: a checkpoint inherits the optimizer's size estimate, which compounds with each iteration.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save_with_totals(
    rows: DataFrame, save: Save = stage, **totals: Column
) -> tuple[DataFrame, dict]:
    """Save ``rows`` and evaluate the aggregates in ``totals`` in the same pass. Null totals become 0."""
    observation = Observation()
    saved = save(
        rows.observe(
            observation, *[total.alias(name) for name, total in totals.items()]
        )
    )
    return saved, {name: total or 0 for name, total in observation.get.items()}


def measure(rows: DataFrame, save: Save = stage) -> Measured:
    """Materialize ``rows`` and record the actual row count and size, which the optimizer can only estimate."""
    saved, totals = save_with_totals(
        rows, save, n_rows=F.count("*"), n_bytes=F.sum(row_bytes(rows.schema))
    )
    return Measured(saved, **totals)


def row_bytes(schema: StructType) -> Column:
    """Return an expression for a row's in-memory size in bytes."""
    return F.expr(_size_expression("", schema))


def _size_expression(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *[
                    _size_expression(f"{value}.`{f.name}`".lstrip("."), f.dataType)
                    for f in data_type
                ],
            ]
        )
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({value}), 0)"
    if isinstance(data_type, AtomicType):
        return "8"
    raise TypeError(f"Columns of type {data_type.simpleString()} can't be measured")
