"""A bitmap of fixed size that tells which keys may belong to a table.

It never misses a key of the table.  Other keys pass by chance, more of them
the more keys the table has, so a join has to follow; the bitmap only saves
that join's shuffle from rows that cannot match.  Its size is given beforehand,
which makes it safe to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23
#: Bits in one row of ``bitmap_construct_agg``.
_ROW_BITS = 1 << 15


class HashFilter(NamedTuple):
    """``bits[i]`` holds bits 8i to 8i + 7, lowest first."""

    bits: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Which of the 64-bit keys may be in the table."""
        at = keys.view(np.uint64) & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def hash_filter(table: DataFrame, key: Column, size: int = BITS) -> HashFilter:
    """The filter of a column of well-spread longs, of ``size`` bits (a power of two from 2^15 on).

    Only the filter itself reaches the driver, in rows of 4 KB.
    """
    # 2^64 is a multiple of the size, so the remainder is the same for signed and unsigned keys.
    place = F.pmod(key, F.lit(size)) + 1
    rows = (table.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).where("row is not null").collect())
    bits = np.zeros((size // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row in rows:
        bits[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return HashFilter(bits.ravel())


def texts_of(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents whose id is in ``keys``, and of few others.

    Other texts are left out where they are read, so that a join with ``keys``
    does not have to shuffle them.
    """
    known = documents.sparkSession.sparkContext.broadcast(hash_filter(keys, F.xxhash64("doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(known.value.may_hold(batch.column("key").to_numpy()))).select(["doc_id", "text"])
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id").alias("key"))
            .mapInArrow(run, "doc_id long, text string"))
