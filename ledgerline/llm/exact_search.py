"""Exact search for the highest inner products over quantised vectors.

Queries and shards are cut into blocks; each pair of blocks is a tile, one
matrix product with a partial selection, and the tiles' lists are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import Workspace, read_corpus
from ledgerline.llm.vector_blocks import QUERY_ROWS, SHARD_ROWS, complete, nearest, packed

STEPS = 256
_LONG = 2 ** 63 - 1


def quantised_products(queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Inner products of floor(256 x), exact; a product beyond a long stops at the nearest long.

    Doubles hold every sum exactly below 2^53; larger ones are summed as
    unbounded integers.
    """
    a, b = np.floor(queries * STEPS), np.floor(cells * STEPS)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a).dot(whole(b).T), -_LONG, _LONG).astype(np.int64)


def _tile(queries: np.ndarray, cells: np.ndarray, *_notes: bytes) -> tuple[np.ndarray, np.ndarray]:
    scores = quantised_products(queries, cells)
    return scores, np.ones(scores.shape, bool)


def exact_matches(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best vectors other than itself.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null or empty or hold a null or non-finite component
    take no part, and a shorter vector counts as filled up with zeros.  Ties
    go to the smaller ``vec_id``.
    """
    work, usable = Workspace(vectors.sparkSession, "exact_search"), complete(F.col("embedding"))
    return nearest(work.store(packed(queries.where(usable), QUERY_ROWS)),
                   work.store(packed(vectors.where(usable), SHARD_ROWS)), _tile, k, "long")


def exact_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_corpus(spark, source_dir, "embeddings")
    return exact_matches(vectors.where(F.col("vec_id") % 50 == 0), vectors)
