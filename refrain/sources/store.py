"""Versioned Parquet tables with atomic multi-table commits.

Data is always written to new directories. A small versioned manifest lists the directories that make up
each table, and creating the manifest commits the transaction. If a job fails before then, the previous
version remains current. A store supports only one writer at a time.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refrain.sources.location import Location

Combine = Callable[[DataFrame], DataFrame]

# Compaction threshold: this many parts of one generation are merged into one part of the next generation.
PARTS_PER_GENERATION = 8

# Number of recent versions whose files are retained for active readers.
VERSIONS_KEPT = 10


class TableStore:
    """A set of named tables under one directory, opened at the latest committed version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)
        self.version = max(self._versions(), default=-1)
        self._tables = self._tables_of(self.version) if self.version >= 0 else {}
        self._changes: dict[str, dict] | None = None
        self._created: set[str] = set()
        self._in_use: deque[set[str]] = deque(maxlen=VERSIONS_KEPT)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table as of the last commit. If it is missing, return an empty copy of ``like`` when provided."""
        if name in self._tables:
            return self._scan(**self._tables[name])
        if like is None:
            raise LookupError(f"{self._folder.path} holds no table {name!r}")
        return like.limit(0)

    @contextmanager
    def transaction(self, version: int | None = None) -> Iterator[None]:
        """Atomically commit the block's ``replace`` and ``append`` calls as one version. Commit nothing on error."""
        version = self.version + 1 if version is None else version
        self._changes = {}
        try:
            yield
            tables = self._tables | self._changes
        finally:
            self._changes = None
        self._manifest(version).create_text(json.dumps(tables))
        self._tables, self.version = tables, version
        self._drop_superseded()

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data."""
        table = {
            "schema": rows.schema.jsonValue(),
            "parts": [self._write(name, rows, generation=0)],
        }
        self._changes[name] = table
        return self._scan(**table)

    def append(
        self, name: str, rows: DataFrame, combine: Combine | None = None
    ) -> DataFrame:
        """Append ``rows`` without rewriting the table and return the written data.

        Parts are compacted by generation, so each row is rewritten a logarithmic number of times.
        ``combine`` reduces rows during compaction, for example by summing counts; readers must also apply it.
        """
        schema = rows.schema.jsonValue()
        new_part = self._write(name, rows, generation=0)
        parts = [
            *(self._tables | self._changes).get(name, {"parts": []})["parts"],
            new_part,
        ]
        while (
            len(
                to_merge := [
                    p for p in parts if p["generation"] == parts[-1]["generation"]
                ]
            )
            >= PARTS_PER_GENERATION
        ):
            merged_df = self._scan(schema, to_merge)
            compacted = self._write(
                name,
                combine(merged_df) if combine else merged_df,
                to_merge[0]["generation"] + 1,
            )
            parts = [*parts[: -len(to_merge)], compacted]
        self._changes[name] = {"schema": schema, "parts": parts}
        return self._scan(schema, [new_part])

    def expired_paths(self, versions_kept: int = VERSIONS_KEPT) -> list[str]:
        """List the directories, then the manifests, used only by versions older than the latest ``versions_kept``.

        The store never deletes files from previous runs, so these must be cleaned up externally.
        Only paths referenced by a manifest are listed, so a running job's uncommitted parts are never included.
        """
        if versions_kept < 1:
            raise ValueError("At least the newest version must be kept")
        paths_per_version = [
            _referenced_paths(version, self._tables_of(version))
            for version in self._versions()
        ]
        paths = (
            set()
            .union(*paths_per_version[:-versions_kept])
            .difference(*paths_per_version[-versions_kept:])
        )
        expired = [
            self._folder / path
            for path in sorted(paths, key=lambda path: (path.endswith(".json"), path))
        ]
        return [location.path for location in expired if location.exists()]

    def _versions(self) -> list[int]:
        names = (self._folder / "versions").names()
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def _tables_of(self, version: int) -> dict[str, dict]:
        return json.loads(self._manifest(version).read_text())

    def _manifest(self, version: int) -> Location:
        return self._folder / _manifest_name(version)

    def _write(self, name: str, rows: DataFrame, generation: int) -> dict:
        if self._changes is None:
            raise RuntimeError("Tables can be changed only inside a transaction")
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet((self._folder / folder).path)
        self._created.add(folder)
        return {"folder": folder, "generation": generation}

    def _scan(self, schema: dict, parts: list[dict]) -> DataFrame:
        paths = [(self._folder / part["folder"]).path for part in parts]
        return self._spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def _drop_superseded(self) -> None:
        """Delete files this instance wrote that no retained version references. Files from previous runs are kept."""
        self._created.add(_manifest_name(self.version))
        self._in_use.append(_referenced_paths(self.version, self._tables))
        for path in self._created.difference(*self._in_use):
            (self._folder / path).remove()
            self._created.remove(path)


def _referenced_paths(version: int, tables: dict[str, dict]) -> set[str]:
    return {_manifest_name(version)} | {
        part["folder"] for table in tables.values() for part in table["parts"]
    }


def _manifest_name(version: int) -> str:
    return f"versions/{version:010d}.json"
