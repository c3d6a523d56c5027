"""Ingestion and export jobs: load and validate raw lines, and export tables as plain text."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from refrain.functions.fields import Layout
from refrain.jobs.outputs import write_with_quarantine
from refrain.operators.parsing import find_invalid_lines, parse_records
from refrain.sources.writers import (
    is_text_serializable,
    read_text,
    write_table,
    write_text,
)


def load_table(lines: DataFrame, layout: Layout, output: str) -> DataFrame:
    """Write valid lines as a typed table, quarantine invalid lines and return the table."""
    records, rejected = parse_records(lines, layout)
    table = records.select("line_id", *layout.schema.names)
    return write_with_quarantine(lambda: write_table(table, output), rejected, output)


def validate_lines(lines: Mapping[Layout, DataFrame], output: str) -> DataFrame:
    """Write and return all invalid lines, unchanged and with a rejection reason, so they can be fixed upstream."""
    invalid_dfs = [
        find_invalid_lines(raw_lines, layout) for layout, raw_lines in lines.items()
    ]
    return write_table(reduce(lambda acc, df: acc.unionByName(df), invalid_dfs), output)


def export_text(df: DataFrame, output: str, separator: str = "\t") -> DataFrame:
    """Write rows as delimited text and return the data read back from the output files.

    Values are not quoted, so rows with a separator or line break inside a value are quarantined instead.
    A single-column DataFrame is written as one value per line.
    """
    is_writable = is_text_serializable(df.schema, separator)
    write_with_quarantine(
        lambda: write_text(df.where(is_writable), output, separator),
        df.where(~is_writable),
        output,
    )
    return read_text(df.sparkSession, output, df.schema, separator)
