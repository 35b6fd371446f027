"""Phrases equal those of counting every phrase of every text at once."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline.llm.collocations import collocations
from ledgerline.llm.hash_filter import hash_filter

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted_at_once(documents: list[tuple], least: int, most: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in documents:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, uses in counts.items():
        candidates = {p: a for p, a in uses.items() if len(p) > 1 and a >= least}
        covered = {longer[i:i + size] for longer, a in candidates.items() for size in range(2, len(longer))
                   for i in range(len(longer) - size + 1) if 100 * a >= 80 * candidates[longer[i:i + size]]}
        found = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (uses[p[:k]] + uses[p[k:]]), k, uses[p[:k]], uses[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(rows)


def _documents() -> list[tuple]:
    # Made-up words: fixed phrases in random text, in one frequent, one rare and one missing language.
    rng = random.Random(4)
    phrases = ["new york", "New York City", "as a matter of fact", "état civil", "a b c d e"]
    rows = []
    for i in range(1500):
        words = [rng.choice(phrases) if rng.random() < 0.1 else f"w{int(rng.paretovariate(0.8)) % 400}" for _ in range(rng.randint(0, 60))]
        text = "".join(word + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " ! "]) for word in words)
        rows.append((i, text, rng.choice(["en", "en", "en", "fr", None])))
    rows += [(2000 + i, "the very same copy of a text", "en") for i in range(500)]
    rows += [(3000, None, "en"), (3001, "", None), (3002, " .,;\n", "de"), (3003, "x" * 2_000_000 + " new york", "en")]
    return [*rows, (3004, " ".join(rng.choice(["new york", "far away", "w1"]) for _ in range(150_000)), "en"),
            (3005, "new" + " " * 1_200_000 + "york", "fr")]


def test_equals_counting_at_once(spark):
    documents = _documents()
    table = spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, lang string, rank long").repartition(5)
    assert sorted(map(tuple, collocations(table).collect())) == counted_at_once(documents, 30, 2000)
    assert sorted(map(tuple, collocations(table, most=3).collect())) == counted_at_once(documents, 30, 3)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_a_larger_filter_keeps_many_keys_apart(spark):
    keys = spark.range(3_000_000).select(F.xxhash64("id").alias("key"))
    others = spark.range(5_000_000, 5_100_000).select(F.xxhash64("id").alias("key")).toPandas()["key"].to_numpy()
    found = hash_filter(keys, F.col("key"), 1 << 26)
    assert found.may_hold(keys.limit(1000).toPandas()["key"].to_numpy()).all()
    assert found.may_hold(others).mean() < 0.06
