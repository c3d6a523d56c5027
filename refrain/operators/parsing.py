"""Parse raw input lines into typed rows, retaining the lines that fail validation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.fields import Layout


class ValidationResult(NamedTuple):
    """Each input line appears in exactly one output: parsed in ``accepted`` or unchanged in ``rejected``."""

    accepted: DataFrame
    rejected: DataFrame


def parse_records(lines: DataFrame, layout: Layout) -> ValidationResult:
    """Parse full records. Extra fields are dropped, and empty numeric fields other than the id become null."""
    return _split_valid_lines(lines, layout, layout.is_sound(), layout.schema.names)


def parse_fields(
    lines: DataFrame, layout: Layout, field_names: Sequence[str]
) -> ValidationResult:
    """Parse only the given fields, rejecting a line only if one of those fields is invalid."""
    return _split_valid_lines(lines, layout, layout.holds(*field_names), field_names)


def parse_leniently(
    lines: DataFrame, layout: Layout, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields to every line, using null for missing or malformed values."""
    return lines.withColumns({name: layout.value_or_null(name) for name in field_names})


def find_invalid_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that violate the layout, with their ``source_table`` and the first matching ``reason``."""
    line = F.col("raw_line")
    n_fields = len(layout.schema)
    is_malformed = ~layout.is_sound()
    has_extra_fields = layout.has_fields(n_fields + 1)
    reason = (
        F.when(line == "", "blank")
        .when(~layout.has_fields(n_fields), "too_few_fields")
        .when(is_malformed & line.startswith(layout.separator), "missing_id")
        .when(is_malformed, "bad_number")
        .otherwise("surplus_fields")
    )
    return lines.where(is_malformed | has_extra_fields).select(
        F.lit(layout.table).alias("source_table"), "*", reason.alias("reason")
    )


def _split_valid_lines(
    lines: DataFrame, layout: Layout, is_valid: Column, field_names: Sequence[str]
) -> ValidationResult:
    accepted = lines.where(is_valid).withColumns(
        {name: layout.value(name) for name in field_names}
    )
    return ValidationResult(accepted.drop("raw_line"), lines.where(~is_valid))
