"""Exact matches equal brute force; approximate ones reach nine tenths of it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.exact_search import exact_matches
from ledgerline.llm.multi_index import approximate_matches

SHAPE = "vec_id long, embedding array<double>, score string"
ODD = [(9001, None), (9002, []), (9003, [None] * 8), (9004, [float("nan")] * 8), (9005, [float("inf")] * 8)]


def _vectors(spark, n: int):
    rng = np.random.default_rng(8)
    cells = np.round(rng.normal(size=(n, 8)), 2)
    cells[10:60] = cells[10]
    rows = [(int(i), row.tolist(), "x") for i, row in enumerate(cells)] + [(*row, None) for row in ODD]
    return cells, spark.createDataFrame(rows, SHAPE)


def test_exact_matches_equal_brute_force_with_ties(spark):
    cells, vectors = _vectors(spark, 700)
    found = exact_matches(vectors.where("vec_id % 50 = 0 or vec_id > 9000"), vectors).orderBy("query_id", "rank").collect()
    steps = np.floor(cells * 256).astype(int)
    expected = []
    for query in range(0, 700, 50):
        scores = steps @ steps[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        expected += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert [tuple(r) for r in found] == expected


def test_huge_components_and_few_vectors(spark):
    rows = [(1, [1e14, 1.0], None), (2, [1e3, 2.0], None), (3, [-1.0, 0.5], None)]
    vectors = spark.createDataFrame(rows, SHAPE)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in exact_matches(vectors, vectors).collect()}
    assert len(found) == 6 and found[1, 1] == (2, 2 ** 63 - 1 if 1e14 * 256 * 256e3 > 2 ** 63 else int(1e14 * 256 * 256e3) + 256 * 512)
    assert exact_matches(vectors.limit(0), vectors).count() == exact_matches(vectors.limit(0), vectors.limit(0)).count() == 0
    assert approximate_matches(vectors.limit(0), vectors.limit(0)).count() == 0


def test_approximate_matches_reach_their_recall(spark):
    cells, vectors = _vectors(spark, 1500)
    found = approximate_matches(vectors.where(F.col("vec_id") % 20 == 0), vectors).collect()
    hits = 0
    for query in range(0, 1500, 20):
        scores = cells @ cells[query]
        scores[query] = -np.inf
        least = np.sort(scores)[-20]
        mine = [r for r in found if r.query_id == query]
        assert len(mine) == 20 and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += sum(scores[r.vec_id] >= least - 1e-9 for r in mine)
    assert hits / (75 * 20) >= 0.9


def test_few_vectors_still_give_all_matches(spark):
    from random import Random

    from ledgerline.llm.multi_index import approximate_matches

    rng = Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(25)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = approximate_matches(vectors, vectors).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [20] * 25
