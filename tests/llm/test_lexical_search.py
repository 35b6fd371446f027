"""Search results equal those of scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.hash_filter import hash_filter
from ledgerline.llm.lexical_search import ranked_documents

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def scored_one_by_one(items: dict, documents: dict, k: int) -> list[tuple]:
    counts = {i: Counter(terms(text)) for i, text in documents.items()}
    n, words = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    held = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            size = 10 + 90 * c.total() * n // max(1, words)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * size))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_equals_scoring_every_document(spark):
    # Made-up texts, with frequent and rare words, copies and odd rows.
    rng = random.Random(2)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 3000}"
    documents = {i: " ".join(word() for _ in range(rng.randint(1, 300))) for i in range(3000)}
    documents |= {5000 + i: documents[i % 3].upper() for i in range(60)}
    documents |= {6000: None, 6001: "", 6002: "... !?", 6003: "Été w1_w2", 6004: " ".join(word() for _ in range(200_000))}
    items = {i: " ".join(word() for _ in range(rng.randint(1, 40))) for i in range(40)}
    items |= {100: None, 101: "", 102: "nowhere", 103: "ÉTÉ été", 104: documents[2]}
    found = ranked_documents(
        spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id long, text string, doc_id long"),
        spark.createDataFrame([(i, t, 1) for i, t in documents.items()], "doc_id long, text string, score long").repartition(3))
    assert sorted(map(tuple, found.collect())) == scored_one_by_one(items, documents, 10)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_documents(items, documents.limit(0)).count() == 0
    assert ranked_documents(items.limit(0), documents).count() == 0


def test_filter_holds_all_keys_and_few_others(spark):
    keys = spark.range(1000).select(F.xxhash64("id").alias("key"))
    known = hash_filter(keys, F.col("key"))
    own = np.array([row.key for row in keys.collect()])
    assert known.may_hold(own).all() and known.may_hold(own + 12_345).mean() < 0.01
    assert not hash_filter(keys.limit(0), F.col("key")).may_hold(own).any()
