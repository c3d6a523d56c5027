"""Merge incoming batches into stored tables. Each merge is a single commit and is idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.fields import TWEET_LINES, Layout
from refrain.operators.parsing import parse_records
from refrain.operators.versions import (
    VERSION_COLUMNS,
    newest_versions,
    apply_changes,
    resolve_latest_versions,
)
from refrain.operators.words import user_word_counts
from refrain.plans.joins import join_balanced
from refrain.plans.parallel import run_concurrently
from refrain.sources.readers import with_positions
from refrain.sources.store import TableStore

# Composite key for an input file, since upstream systems may reuse file names.
FILE_KEY_COLUMNS = ["file_name", "exported_at"]


@dataclass(frozen=True)
class RecordTable:
    """A merge-on-read table of albums or artists, stored as three tables whose names start with ``prefix``.

    ``records`` is the initial snapshot and is never rewritten. ``changes`` accumulates the versions
    upserted since then, and ``rejected`` holds the invalid lines from the latest batch.
    """

    layout: Layout
    prefix: str = ""

    def start(self, store: TableStore, rows: DataFrame) -> None:
        store.replace(f"{self.prefix}records", rows)

    def merge(self, store: TableStore, lines: DataFrame) -> DataFrame:
        """Append and return the latest versions in ``lines`` that insert or replace a record. Requires a transaction."""
        parsed, rejected = parse_records(with_positions(lines), self.layout)
        incoming = parsed.select(*self.layout.schema.names, *VERSION_COLUMNS)
        records, changes = (
            store.read(self.prefix + name, like=incoming)
            for name in ("records", "changes")
        )

        def append_changes() -> DataFrame:
            existing = changes.unionByName(records, allowMissingColumns=True)
            upserts = resolve_latest_versions(
                incoming, existing, self.layout.key
            ).withColumn("commit", F.lit(store.version + 1))
            return store.append(f"{self.prefix}changes", upserts, self._newest)

        return run_concurrently(
            lines.sparkSession,
            append_changes,
            lambda: store.replace(f"{self.prefix}rejected", rejected),
        )[0]

    def read(
        self, store: TableStore, uncommitted: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, each with its ``outcome`` in the latest merge: kept, replaced or inserted."""
        if uncommitted is None and f"{self.prefix}changes" not in store:
            return store.read(f"{self.prefix}records").withColumn(
                "outcome", F.lit("kept")
            )
        changes = store.read(f"{self.prefix}changes", like=uncommitted)
        latest_commit = store.version
        if uncommitted is not None:
            changes = changes.union(uncommitted)
            latest_commit = latest_commit + 1
        current = apply_changes(
            store.read(f"{self.prefix}records", like=changes),
            self._newest(changes),
            self.layout.key,
        )
        outcome = F.when(F.col("commit") == latest_commit, F.col("outcome")).otherwise(
            "kept"
        )
        return current.select(*self.layout.schema.names, outcome.alias("outcome"))

    def _newest(self, changes: DataFrame) -> DataFrame:
        return newest_versions(changes, self.layout.key, "commit")


def store_records(store: TableStore, rows: DataFrame) -> None:
    """Initialize the ``records`` table from ``rows`` if it does not exist."""
    if "records" not in store:
        with store.transaction():
            store.replace("records", rows)


def upsert_records(store: TableStore, lines: DataFrame, layout: Layout) -> DataFrame:
    """Upsert valid lines into a ``RecordTable`` and return its rows. Only the incoming batch is written."""
    table = RecordTable(layout)
    with store.transaction():
        table.merge(store, lines)
    return table.read(store)


def store_word_counts(store: TableStore, tweets: DataFrame) -> None:
    """Initialize the ``counts`` table from ``tweets`` if it does not exist."""
    if "counts" not in store:
        with store.transaction():
            store.replace(
                "counts",
                user_word_counts(tweets).withColumn("n_added", F.lit(0).cast("bigint")),
            )


def merge_word_counts(store: TableStore, lines: DataFrame) -> DataFrame:
    """Merge tweet files not yet listed in ``applied_files`` and return the current word counts.

    Only new files are counted and written. A reused file name with a different export time is treated as new.
    """
    if "applied_files" in store:
        lines = join_balanced(
            lines, store.read("applied_files"), FILE_KEY_COLUMNS, "left_anti"
        ).select(lines.columns)
    tweets, rejected = parse_records(lines, TWEET_LINES)
    new_counts = user_word_counts(tweets).withColumn("n_added", F.col("n"))
    with store.transaction():
        run_concurrently(
            lines.sparkSession,
            lambda: store.append("counts", new_counts, _sum_word_counts),
            lambda: store.append("rejected", rejected),
            lambda: store.append(
                "applied_files", lines.select(FILE_KEY_COLUMNS).distinct()
            ),
        )
    return read_word_counts(store)


def read_word_counts(store: TableStore) -> DataFrame:
    """Return one row per user and word. ``n_added`` is the portion of ``n`` added by incremental merges."""
    return _sum_word_counts(store.read("counts"))


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_name", "word").agg(
        F.sum("n").alias("n"), F.sum("n_added").alias("n_added")
    )
