"""Groups are compared with all pairs of full shingle sets."""

from __future__ import annotations

import contextlib
import io
import random
import re

import numpy as np

from ledgerline.llm.near_dedup import HASHES, near_duplicate_groups, least_matches, signature
from ledgerline.llm.tables import Workspace

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups_of_all_pairs(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets, group = {i: shingles(text, size) for i, text in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_all_pairs(spark):
    # Made-up texts: families of copies that differ in some words, exact copies, and odd rows.
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ONE", 5: "two words", 6: "two  WORDS", 7: "É é"}
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randint(20, 200))]
        for _ in range(15):
            copy = [word if rng.random() > 0.012 else "x" + word for word in base]
            texts[len(texts) * 7 + 11] = " ".join(copy)
    texts.update({10_000 + i: "the same text over and over again" for i in range(300)})
    texts[20_000] = " ".join(f"long{i}" for i in range(150_000))
    rows = [(i, text, i) for i, text in texts.items()]
    found = {r.doc_id: r for r in near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string, component_id long"), shingle_words=4).collect()}
    assert {i: r.component_id for i, r in found.items()} == groups_of_all_pairs(texts, 4)
    assert all(r.n_shingles == len(shingles(texts[i], 4)) and r.kept == (r.component_id == i) for i, r in found.items())


def python_steps_sharing_a_stage(plan: str) -> list[tuple[str, str]]:
    """Pairs of Python steps, one above the other in an explained plan, without a shuffle between them."""
    found, above = [], []
    for line in plan.splitlines():
        name = re.search(r"[A-Z]\w+", line)
        if name and "==" not in line:
            above = [(depth, step) for depth, step in above if depth < name.start()]
            if "Exchange" in name[0]:
                above.append((name.start(), ""))
            elif re.search("InArrow|InPandas|EvalPython", name[0]):
                if above and above[-1][1]:
                    found.append((above[-1][1], name[0]))
                above.append((name.start(), name[0]))
    return found


def test_no_task_needs_two_python_workers(spark, monkeypatch):
    plans, store = [], Workspace.store

    def explained(self, df, *partition_by):
        with contextlib.redirect_stdout(io.StringIO()) as printed:
            df.explain()
        plans.append(printed.getvalue())
        return store(self, df, *partition_by)
    monkeypatch.setattr(Workspace, "store", explained)
    # Made-up texts: every second one is a near copy of the one before.
    texts = [" ".join(f"w{i // 2}_{k}" for k in range(60)) + " end" * (i % 2) for i in range(40)]
    groups = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert groups.where("kept").count() == 20
    assert sum("InArrow" in plan for plan in plans) >= 3
    assert [python_steps_sharing_a_stage(plan) for plan in plans] == [[]] * len(plans)


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_the_overlap_and_true_pairs_survive():
    rng = np.random.default_rng(3)
    matches = []
    for _ in range(40):
        pool = np.unique(rng.integers(0, 2 ** 64, 1000, dtype=np.uint64))
        matches.append((signature(pool[:900]) == signature(pool[100:])).mean())
    assert abs(np.mean(matches) - 0.8) < 0.02
    assert min(matches) * HASHES >= least_matches(HASHES, 0.8, 1e-5)
