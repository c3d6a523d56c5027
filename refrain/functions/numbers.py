"""Critic scores and exact sums."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CRITICS = ("rolling_stone", "mtv", "music_maniac")


def critic_score(critic: str) -> Column:
    """Return a critic's album score, treating NaN and infinite values as null."""
    score = F.col(f"{critic}_critic")
    return F.when(F.abs(score) < math.inf, score)


def average_score() -> Column:
    """Return the unrounded mean of an album's three scores, or null if any is missing."""
    first, second, third = map(critic_score, CRITICS)
    return (first + second + third) / 3


def decimal_sum(column_name: str) -> Column:
    """Sum an integer column as decimal(38,0) to avoid overflow regardless of summation order."""
    return F.sum(F.col(column_name).cast("decimal(38,0)"))


def to_bigint(value: Column) -> Column:
    """Cast a decimal to bigint, raising an error on overflow regardless of ANSI mode."""
    bigint_value = value.try_cast("bigint")
    overflow_error = F.raise_error(
        F.concat(F.lit("The total does not fit in 64 bits: "), value.cast("string"))
    )
    return F.when(value.isNotNull() & bigint_value.isNull(), overflow_error).otherwise(
        bigint_value
    )


def exact_sum(column_name: str) -> Column:
    """Return the bigint sum of a column's non-null values, or 0 if there are none."""
    return F.coalesce(to_bigint(decimal_sum(column_name)), F.lit(0))
