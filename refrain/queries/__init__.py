"""Predefined queries over a directory of Parquet tables.

Every public function in this package's query modules takes ``(spark, data_dir)`` and returns a DataFrame.
All other parameters are optional. Queries that write files use ``output``, which defaults to a new
scratch directory under ``spark.checkpoint.dir``.

``sql/<name>.sql`` contains the DuckDB equivalent of each query that can be expressed in SQL.
"""

from importlib import resources


def equivalent_sql() -> dict[str, str]:
    """Return the DuckDB statements keyed by query name. Each table must be registered as a view of the same name."""
    files = sorted(
        (resources.files(__name__) / "sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
