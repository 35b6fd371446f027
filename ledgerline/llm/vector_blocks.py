"""Blocks of vectors, tiles of query blocks against shard blocks, and merging of top lists.

Vectors travel as rows that each pack some thousand of them, so a search is a
join of few rows whose every pair is one matrix product.  Only a tile's best
matches leave it, and per-query lists are merged in levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 512
SHARD_ROWS = 4096
MERGED_LISTS = 32


def complete(vector: Column) -> Column:
    """Whether a vector is present, has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix of doubles; shorter vectors are filled up with zeros."""
    column = column.cast(pa.list_(pa.float64()))
    sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    if len(sizes) and (sizes == sizes[0]).all():
        return flat.reshape(len(sizes), -1)
    found = np.zeros((len(sizes), sizes.max(initial=0)))
    found[np.arange(found.shape[1]) < sizes[:, None]] = flat
    return found


def packed(vectors: DataFrame, rows: int, describe: Callable[[np.ndarray], list[bytes]] | None = None) -> DataFrame:
    """Rows ``shard, ids, width, cells, note`` of up to ``rows`` vectors, each block in order of ``vec_id``.

    ``describe`` may add a note made from a block's matrix, a bytes value per vector.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids, cells = part.column("vec_id").to_numpy(), matrix(part.column("embedding"))
                order = np.argsort(ids, kind="stable")
                ids, cells = ids[order], cells[order]
                note = b"".join(describe(cells)) if describe else b""
                yield pa.RecordBatch.from_pylist([{"ids": ids.tobytes(), "width": cells.shape[1],
                                                   "cells": cells.tobytes(), "note": note}])
    blocks = (vectors.select("vec_id", "embedding").repartition(max(1, -(-vectors.count() // rows)))
              .mapInArrow(run, "ids binary, width long, cells binary, note binary"))
    return blocks.withColumn("shard", F.monotonically_increasing_id())


def best_of_tile(scores: np.ndarray, ids: np.ndarray, k: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest allowed scores, ties to the smaller id (ids ascend)."""
    ranked = np.where(allowed, scores, scores.min(initial=0) - 1 if scores.dtype.kind != "f" else -np.inf)
    if ranked.shape[1] > k:
        least = np.partition(ranked, ranked.shape[1] - k, axis=1)[:, ranked.shape[1] - k]
        allowed = allowed & (ranked >= least[:, None])
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -ranked[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


Tile = Callable[[np.ndarray, np.ndarray, bytes, bytes], tuple[np.ndarray, np.ndarray]]


def nearest(queries: DataFrame, shards: DataFrame, tile: Tile, k: int, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score`` of every query's ``k`` best matches over all shards.

    ``queries`` and ``shards`` are packed blocks; every pair of blocks is one
    tile.  ``tile(query_cells, shard_cells, query_note, shard_note)`` returns
    the scores and which of them count; a query never matches itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, query_ids = np.frombuffer(x["ids"], np.int64), np.frombuffer(x["query_ids"], np.int64)
                width = max(x["width"], x["query_width"])
                cells, query_cells = (np.pad(np.frombuffer(x[f"{side}cells"]).reshape(-1, x[f"{side}width"]),
                                             ((0, 0), (0, width - x[f"{side}width"]))) for side in ("", "query_"))
                scores, allowed = tile(query_cells, cells, x["query_note"], x["note"])
                rows, columns = best_of_tile(scores, ids, k, allowed & (query_ids[:, None] != ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[rows]), pa.array(np.full(len(rows), x["shard"])), pa.array(ids[columns]),
                     pa.array(scores[rows, columns])], ["query_id", "shard", "vec_id", "score"])

    asked = queries.select(*[F.col(name).alias(f"query_{name}") for name in ("ids", "width", "cells", "note")])
    lists = asked.crossJoin(shards).mapInArrow(run, f"query_id long, shard long, vec_id long, score {score_type}")
    lists = top(lists.withColumn("shard", F.pmod(F.xxhash64("shard"), F.lit(MERGED_LISTS))), k, "query_id", "shard")
    return top(lists.drop("rank"), k, "query_id").select("query_id", "rank", "vec_id", "score")


def top(lists: DataFrame, k: int, *by: str) -> DataFrame:
    """The ``k`` highest scores per key, ranked from 1, ties to the smaller ``vec_id``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
