"""Aggregate building blocks: conditional counts and sums, rates, averages.

Every helper returns an aggregate ``Column`` so one ``groupBy().agg(...)``
computes a whole mart in a single partial-then-final hash aggregation; equal
sub-expressions (for example the closed count behind two rates) are computed
once by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def conditional_count(predicate: Column) -> Column:
    """Rows where the predicate is true; NULL counts as false; 0 over no rows."""
    return F.count(F.when(predicate, F.lit(1)))


def conditional_sum(predicate: Column, value: Column, zero: Column | None = None) -> Column:
    """Sum of ``value`` over matching rows; 0 rather than NULL when none match."""
    zero = F.lit(0).cast(MONEY) if zero is None else zero
    return F.sum(F.when(predicate, value).otherwise(zero))


def nonzero_average(value: Column) -> Column:
    """Average of the non-zero values as a double; NULL when all are zero."""
    return F.avg(F.nullif(value, F.lit(0))).cast("double")


def average(value: Column) -> Column:
    """Average skipping NULLs, as a double."""
    return F.avg(value).cast("double")


def conditional_rate(numerator: Column, denominator: Column) -> Column:
    """Ratio of two conditional counts; NULL when the denominator is 0."""
    return F.try_divide(conditional_count(numerator), F.nullif(conditional_count(denominator), F.lit(0))).cast("double")


def summary_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count, min, max, average and sum of a column, grouped or global."""
    c = F.col(column)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        average(c).alias("average"),
        F.sum(c).alias("sum"),
    )


def money_product(a: Column, b: Column) -> Column:
    """Exact ``decimal(38,9)`` product of an amount and a factor, rounded half-up.

    Multiplying two ``decimal(38,9)`` values directly loses three digits
    (Spark caps the result at scale 6).  The amount is therefore split at
    10^12: the upper part times the factor in billionths is a whole number,
    and the lower part times the factor fits ``decimal(38,18)``.  That holds
    for factors below 1,000 and products below 10^28; beyond them the result
    has Spark's reduced precision, and an overflow becomes NULL.
    """
    split, billion = F.lit(10 ** 12).cast("decimal(13,0)"), F.lit(10 ** 9).cast("decimal(10,0)")
    factor = b.try_cast("decimal(12,9)")
    upper = F.call_function("div", a, split).cast("decimal(17,0)") * (factor * billion).cast("decimal(12,0)")
    upper = (upper * F.lit(1000).cast("decimal(4,0)")).try_cast("decimal(28,0)")
    lower = ((a % split).cast("decimal(21,9)") * factor).cast("decimal(25,9)")
    return F.coalesce((upper + lower).try_cast(MONEY), F.try_multiply(a, b).try_cast(MONEY))
