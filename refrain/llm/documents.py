"""Helpers for reading document text and filtering documents while preserving their columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.plans.joins import join_balanced
from refrain.plans.materialize import Measured


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_id(), sanitize_text().alias("text"))


def anti_join_by_key(
    docs: DataFrame, key: Column, excluded_keys: DataFrame | Measured
) -> DataFrame:
    """Return rows whose ``key`` is not in the ``key`` column of ``excluded_keys``. Struct keys are null-safe."""
    return join_balanced(
        _wrap_with_key(docs, key), excluded_keys, "key", "left_anti"
    ).select("row.*")


def deduplicate_by_key(
    docs: DataFrame, key: Column, duplicate_keys: Measured
) -> DataFrame:
    """Keep one row per ``key``, aggregating only the rows that match the precomputed ``duplicate_keys``."""
    if not duplicate_keys.n_rows:
        return docs
    deduplicated = join_balanced(
        _wrap_with_key(docs, key), duplicate_keys, "key", "left_semi"
    ).dropDuplicates(["key"])
    return anti_join_by_key(docs, key, duplicate_keys).union(
        deduplicated.select("row.*")
    )


def _wrap_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Add the join key and nest the input columns in a struct to avoid name collisions with internal columns."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))
