"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^12 registers give a relative standard error of 1.6%. Sets of a few hundred values are counted exactly.
LOG_REGISTERS = 12


def distinct_sketch(name: str) -> Column:
    """Aggregate a column's non-null values into a sketch."""
    # Hash first to support any column type and to count empty strings, which the sketch would otherwise skip.
    return F.hll_sketch_agg(
        F.when(F.col(name).isNotNull(), F.xxhash64(name)), LOG_REGISTERS
    )


def estimate_distinct(name: str) -> Column:
    """Estimate the number of distinct non-null values in a column."""
    return F.hll_sketch_estimate(distinct_sketch(name))
