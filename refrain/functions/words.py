"""Space and whitespace tokenizers. Both preserve case and punctuation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Tokenizer = Callable[[Column], Column]

# Unicode White_Space plus the separators U+001C to U+001F, matching Python's str.split.
WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"

# Text limited to these ranges contains no whitespace other than the ASCII space.
_SIMPLE_WHITESPACE_PATTERN = (
    r"\A[ -~]*+(?:[\xA1-\x{167F}\x{3001}-\x{10FFFF}][ -~]*+)*+\z"
)


def split_at_spaces(text: Column) -> Column:
    """Split on single spaces. Consecutive, leading and trailing spaces produce empty tokens."""
    return F.split(text, " ", -1)


def split_at_white_space(text: Column) -> Column:
    """Split on any whitespace, dropping empty tokens."""
    # Splitting on a single character is several times faster than on a character class, and covers most texts.
    normalized = F.when(text.rlike(_SIMPLE_WHITESPACE_PATTERN), text).otherwise(
        F.regexp_replace(text, f"[{WHITE_SPACE}]", " ")
    )
    return F.array_remove(split_at_spaces(normalized), "")


def has_word(text: Column) -> Column:
    """Check whether ``split_at_white_space`` would return at least one token."""
    return text.rlike(f"[^{WHITE_SPACE}]")
