"""Latest-row-per-key deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__latest_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order_by``.

    ``order_by`` holds sort expressions such as ``F.col("t").desc_nulls_last()``;
    extra trailing expressions break ties.  NULL keys form one group.  The
    filter on ``row_number() = 1`` lets Catalyst insert a partial
    ``WindowGroupLimit`` before the shuffle, so a hot key is cut down to one
    row per map task before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
