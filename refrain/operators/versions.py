"""Deduplicate records to their latest version and upsert them into a stored table.

Versions are ordered by export time, then by file name for text files, then by line position. The highest
is the latest. ``readers.with_positions`` adds these three columns to input lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.plans.joins import join_balanced
from refrain.plans.materialize import measure
from refrain.plans.ranking import top_rows_per_group

VERSION_COLUMNS = ("exported_at", "file_order", "line_id")


def newest_versions(records: DataFrame, key: str, *tie_breakers: str) -> DataFrame:
    """Return the latest record for each ``key``."""
    return top_rows_per_group(
        records, key, [F.desc(name) for name in (*VERSION_COLUMNS, *tie_breakers)], 1
    ).drop("place")


def resolve_latest_versions(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the latest incoming record for each ``key``, unless ``existing`` has a newer version.

    ``outcome`` is "inserted" or "replaced". Existing rows without a version are older than any incoming row.
    ``existing`` is only scanned: just the incoming keys are shuffled, unless they are too many to broadcast.
    """
    latest = measure(newest_versions(incoming, key))
    matched = join_balanced(existing, latest.select(key), key, "left_semi")
    is_new = F.col("held").isNull()
    return (
        latest.rows.join(
            matched.groupBy(key).agg(F.max(F.struct(*VERSION_COLUMNS)).alias("held")),
            key,
            "left",
        )
        .where(is_new | (F.struct(*VERSION_COLUMNS) >= F.col("held")))
        .select(
            *incoming.columns,
            F.when(is_new, "inserted").otherwise("replaced").alias("outcome")
        )
    )


def apply_changes(existing: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes`` into ``existing`` by ``key``, filling missing columns with null."""
    unchanged = join_balanced(existing, changes.select(key), key, "left_anti")
    return changes.unionByName(unchanged, allowMissingColumns=True)
