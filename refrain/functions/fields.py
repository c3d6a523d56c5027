"""Layouts of delimited input files, with expressions to parse and validate the ``raw_line`` column.

Files have no header, quoting or escaping: every separator ends a field. Each line is validated with a
single regular expression, because filtering on individual fields would split the line again for every
field.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from refrain import schemas

# Accepted text format for each numeric type. The digit limits prevent overflow when casting.
TYPE_PATTERNS = {
    LongType(): r" *[+-]?[0-9]{1,18} *",
    IntegerType(): r" *[+-]?[0-9]{1,9} *",
    DoubleType(): r" *[+-]?[0-9]{1,18}(?:[.][0-9]+)? *",
}


@dataclass(frozen=True, eq=False)
class Layout:
    """The separator and schema of a delimited file. ``key`` names the leading id column, if any."""

    table: str
    separator: str
    schema: StructType
    key: str | None = None

    def text(self, name: str) -> Column:
        """Return the raw field text, or null if the line has too few fields."""
        return F.get(
            F.split("raw_line", re.escape(self.separator), -1),
            self.schema.names.index(name),
        )

    def value(self, name: str) -> Column:
        """Parse a field from a validated line. Empty strings are preserved; empty numeric fields become null."""
        text = self.text(name)
        data_type = self.schema[name].dataType
        return (
            text
            if data_type == StringType()
            else F.when(text != "", text.try_cast(data_type))
        )

    def value_or_null(self, name: str) -> Column:
        """Parse a field from an unvalidated line, returning null if it is missing or malformed."""
        text = self.text(name)
        data_type = self.schema[name].dataType
        if data_type not in TYPE_PATTERNS:
            return text
        return F.when(
            text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
        )

    def holds(self, *names: str) -> Column:
        """Check that the named fields are present and that the numeric ones are well formed."""
        last_index = max(self.schema.names.index(name) for name in names)
        fields = self.schema.fields[: last_index + 1]
        return self._starts_with(
            [TYPE_PATTERNS.get(f.dataType) if f.name in names else None for f in fields]
        )

    def is_sound(self) -> Column:
        """Check that all fields are present and numeric fields are well formed. Non-key fields may be empty."""
        patterns = []
        for field in self.schema:
            pattern = TYPE_PATTERNS.get(field.dataType)
            patterns.append(
                f"(?:{pattern})?" if pattern and field.name != self.key else pattern
            )
        return self._starts_with(patterns)

    def has_fields(self, count: int) -> Column:
        """Check that the line has at least ``count`` fields."""
        return self._starts_with([None] * count)

    def _starts_with(self, patterns: Sequence[str | None]) -> Column:
        """Match the leading fields against ``patterns``, where ``None`` matches any text."""
        leading_fields = self.separator.join(
            pattern or f"[^{self.separator}]*" for pattern in patterns[:-1]
        )
        prefix = leading_fields + self.separator if leading_fields else ""
        last_field = rf"{patterns[-1]}(?:{self.separator}|\z)" if patterns[-1] else ""
        return F.col("raw_line").rlike(rf"\A{prefix}{last_field}")


ALBUM_LINES = Layout("album_lines", ",", schemas.ALBUMS, key="album_id")
ARTIST_LINES = Layout("artist_lines", ",", schemas.ARTISTS, key="artist_id")
TWEET_LINES = Layout("tweet_lines", "\t", schemas.TWEETS)
