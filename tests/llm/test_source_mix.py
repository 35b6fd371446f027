"""Mix targets equal repeated resharing, and documents are taken close to them."""

from __future__ import annotations

from collections import defaultdict

from ledgerline.llm.source_mix import SourceMix, mixed_documents


def reshared(sizes: list[int]) -> list[float]:
    """Share by weights 1, 2, 3; stop at three times a size and share the excess again."""
    targets, left, open_ones = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while left > 1e-9 and open_ones:
        weight = sum(k % 3 + 1 for k in open_ones)
        for k in open_ones:
            targets[k] += left * (k % 3 + 1) / weight
        left = sum(max(0.0, targets[k] - 3 * sizes[k]) for k in open_ones)
        targets = [min(target, 3.0 * size) for target, size in zip(targets, sizes)]
        open_ones = {k for k in open_ones if targets[k] < 3 * sizes[k]}
    return targets


def test_targets_and_taken_words(spark):
    words = {"a": 40_000, "b": 900, "c": 2_000, "d": 15_000, "é": 7_000, None: 5_000, "empty": 0}
    rows = [(None, None, -1), ("", "a", -2)]
    for source, total in words.items():
        rows += [(" ".join(["w"] * 100), source, 0)] * (total // 100)
    rows.append(("", "empty", 0))
    documents = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string, taken int")
    found = SourceMix(documents).taken().collect()
    by_source = defaultdict(lambda: [0, 0.0, 0])
    for r in found:
        assert r.taken <= 3 * r["size"]
        entry = by_source[rows[r.doc_id][1]]
        entry[0], entry[1], entry[2] = r.source_size, r.target, entry[2] + r.taken
    order = sorted(filter(None, words)) + [None]
    for source, target in zip(order, reshared([words[s] for s in order])):
        assert abs(by_source[source][1] - target) < 1e-6 * max(1, target), source
        assert abs(by_source[source][2] - target) <= max(256, 0.02 * target), source
    assert sorted(map(tuple, found)) == sorted(map(tuple, SourceMix(documents).taken().collect()))
    assert mixed_documents(documents).columns == documents.columns
    assert SourceMix(documents.limit(0)).taken().count() == 0


def test_small_sources_reach_their_targets(spark):
    rows = [(0, "w " * 30_000, "large")] + [(i, "w " * (20 + i), f"small{i:02}") for i in range(1, 60)]
    mix = SourceMix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = mix.taken().collect()
    assert len(found) == 60 and all(r.taken == int(r.target) > 0 for r in found)
    slots = [(r.slot, r.source_no) for r in mix.schedule.select("slot", "source_no").distinct().collect()]
    assert len(dict(slots)) == len(slots)
