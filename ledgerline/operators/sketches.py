"""Distinct counts from HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error under 1%, and near-exact counts for small groups.
SKETCH_LG_REGISTERS = 14


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """``keys``, ``name`` (a double) and ``rows`` per group, in one aggregation.

    ``name`` estimates the distinct non-NULL values of ``value``, 0 where there are none.
    """
    sketch = F.hll_sketch_agg(value, F.lit(SKETCH_LG_REGISTERS))
    return df.groupBy(*keys).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(name), F.count(F.lit(1)).alias("rows"))
