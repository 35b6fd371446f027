"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own by k-means, so K centroids
per half make K x K cells.  A query walks the pairs of centroids in order of
their summed closeness, taken from a heap, until the cells it has met hold
``SCANNED_SHARE`` of the corpus; the vectors in them are ranked by their exact
inner product.  Every vector is indexed; only the centroids come from a
sample.

The share is what recall costs: on vectors without clusters (the hard case)
0.7 finds over 0.9 of the true neighbours, and clustered ones need far less.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import Workspace, read_corpus
from ledgerline.llm.vector_blocks import QUERY_ROWS, SHARD_ROWS, complete, matrix, nearest, packed

CENTROIDS = 16
SAMPLE_VECTORS = 10_000
SCANNED_SHARE = 0.7


def halves(cells: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of vectors, cut or filled up to the index's width."""
    cells = np.pad(cells[:, :width], ((0, 0), (0, max(0, width - cells.shape[1]))))
    return cells[:, :width // 2], cells[:, width // 2:]


def closest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def fit_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Plain k-means from evenly spaced starting points."""
    centroids = np.unique(points, axis=0)
    centroids = centroids[np.linspace(0, len(centroids) - 1, min(count, len(centroids))).astype(int)]
    for _ in range(15):
        nearest_one = closest(points, centroids)
        centroids = np.stack([points[nearest_one == k].mean(axis=0) if (nearest_one == k).any() else centroids[k]
                              for k in range(len(centroids))])
    return centroids


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Cells to visit: pairs in falling order of ``first[i] + second[j]`` until they hold ``wanted`` vectors."""
    by_first, by_second = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    visited, held = np.zeros(len(first) * len(second), bool), 0
    heap = [(-(first[by_first[0]] + second[by_second[0]]), 0, 0)]
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = by_first[i] * len(second) + by_second[j]
        visited[cell] = True
        held += sizes[cell]
        if j + 1 < len(second):
            heapq.heappush(heap, (-(first[by_first[i]] + second[by_second[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-(first[by_first[i + 1]] + second[by_second[0]]), i + 1, 0))
    return visited


def approximate_matches(queries: DataFrame, vectors: DataFrame, k: int = 20,
                        scanned_share: float = SCANNED_SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` nearest found, by inner product.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, empty or zero or hold a null or non-finite
    component take no part.  Ties go to the smaller ``vec_id``.
    """
    spark, vector = vectors.sparkSession, F.col("embedding")
    usable = complete(vector) & F.exists(vector, lambda x: x != 0)
    work, vectors = Workspace(spark, "multi_index"), vectors.where(usable).select("vec_id", "embedding")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = matrix(sample.column("embedding").combine_chunks())
    width = points.shape[1]
    first, second = (fit_centroids(half, CENTROIDS) for half in halves(points, width))

    def cells_of(block: np.ndarray) -> list[bytes]:
        left, right = halves(block, width)
        return [(closest(left, first) * len(second) + closest(right, second)).astype(np.int32).tobytes()]

    index = work.store(packed(vectors, SHARD_ROWS, cells_of))
    sizes = np.zeros(len(first) * len(second), np.int64)
    for row in _cell_sizes(index).collect():
        sizes[row.cell] = row.vectors

    wanted = max(scanned_share * sizes.sum(), k + 1)  # a query may meet itself

    def visits_of(block: np.ndarray) -> list[bytes]:
        left, right = halves(block, width)
        return [walk(a, b, sizes, wanted).tobytes() for a, b in zip(left @ first.T, right @ second.T)]

    def tile(query_cells: np.ndarray, shard_cells: np.ndarray, visits: bytes, cells: bytes):
        visited = np.frombuffer(visits, bool).reshape(len(query_cells), -1)
        cell_of = np.frombuffer(cells, np.int32)
        scores = np.full((len(query_cells), len(shard_cells)), -np.inf)
        for cell in np.unique(cell_of).tolist():
            rows, columns = np.flatnonzero(visited[:, cell]), np.flatnonzero(cell_of == cell)
            scores[np.ix_(rows, columns)] = query_cells[rows] @ shard_cells[columns].T
        return scores, visited[:, cell_of]

    asked = work.store(packed(queries.where(usable), QUERY_ROWS, visits_of))
    return nearest(asked, index, tile, k, "double")


def _cell_sizes(index: DataFrame) -> DataFrame:
    """Vectors per cell, one row for each of the K x K cells at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for note in batch.column("note").to_pylist():
                cells, counts = np.unique(np.frombuffer(note, np.int32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.astype(np.int64))], ["cell", "vectors"])
    return (index.select("note").mapInArrow(run, "cell int, vectors long")
            .groupBy("cell").agg(F.sum("vectors").alias("vectors")))


def approximate_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty near neighbours of every twentieth vector among all vectors."""
    vectors = read_corpus(spark, source_dir, "embeddings")
    return approximate_matches(vectors.where(F.col("vec_id") % 20 == 0), vectors)
