"""Spans of the strict patterns equal those of plain patterns; candidates are judged by their surroundings."""

from __future__ import annotations

import random
import re
from math import exp

from ledgerline.llm.personal_data import KINDS, labeler_weights, personal_data


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> list[tuple]:
    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, (pattern, valid) in patterns.items()
                  for m in re.finditer(pattern, text or "") if valid(m.group()))


def card(rng: random.Random) -> str:
    start = "4" + "".join(rng.choices("0123456789", k=14))
    return next(start + d for d in "0123456789" if luhn(start + d))


def test_strict_spans_equal_plain_patterns(spark):
    # Invented personal data in random surroundings, and strings that nearly match.
    rng = random.Random(9)
    parts = ["jo.doe_1@mail.example.com", "a@b.c_d@e.f%g@h.i", "@x.y", "a@b.", "a@b..c", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1",
             "0010.1.2.3", "1.2.3", "+1 (017) 555-7713", "+49 30 1234567 -", "+12", "+1+2 333 444 555", "+123456789012345678", "4111 1111-1111 1111",
             "4111  1111 1111 1111", "12", "token", "é", "日本", "🙂", " ", "\n", ".", "-", "(", "7"]
    texts = {i: "".join(rng.choice(parts) + rng.choice(["", " ", " ", "-", "."]) for _ in range(rng.randint(1, 40))) for i in range(1500)}
    texts |= {2000 + i: f"card {card(rng)} or {card(rng)}7" for i in range(50)}
    texts |= {3000: None, 3001: "", 3002: "1 " * 150_000, 3003: "+1" + " (" * 100_000, 3004: "x@y.z 1.2.3.4 " * 8_000}
    # Plain patterns take too long for these.
    long = {4000: "9" * 300_000, 4001: "a" * 300_000, 4002: "a@b" + ".c" * 150_000}
    table = spark.createDataFrame([(i, t, "x") for i, t in (texts | long).items()], "doc_id long, text string, spans string")
    found = {row.doc_id: row for row in personal_data(table).collect()}
    assert found.keys() == texts.keys() | long.keys()
    assert [found[i].rule_spans for i in long] == [[], [], [(0, 0, 300_003)]]
    for i, text in texts.items():
        assert [tuple(x) for x in found[i].rule_spans] == plain_spans(text), text and text[:200]
        assert set(found[i].rule_spans) <= set(found[i].spans)


def test_candidates_are_judged_by_votes(spark):
    # Invented credentials and addresses; the long words of the last texts are no credentials.
    rng = random.Random(1)
    secret = lambda: "".join(rng.choice("0123456789") + rng.choice("abcdef") for _ in range(20))
    texts = [f'the login token = "{secret()}" is new' for _ in range(80)] + [f"mail to ann{i} (at) example (dot) com now" for i in range(80)]
    texts += [f"see chapter-{i}-of-the-third-book-on-gardening/roses for more" for i in range(80)] + ["version 4.0 of 2021"] * 80
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {row.doc_id: {KINDS[x.kind_no] for x in row.spans} for row in personal_data(table).collect()}
    assert all(kinds[i] == {"secret"} for i in range(80)) and all(kinds[i] == {"email"} for i in range(80, 160))
    assert not any(kinds[i] for i in range(160, 320))


def test_reliabilities_are_recovered():
    # Votes drawn from labelers of known quality, the last of which guesses.
    rng, counts = random.Random(3), {}
    quality = [0.95, 0.85, 0.8, 0.75, 0.5]
    for _ in range(20_000):
        truth = rng.random() < 0.3
        votes = tuple(int(truth == (rng.random() < q)) for q in quality)
        counts[votes] = counts.get(votes, 0) + 1
    prior, weights = labeler_weights(list(counts.items()))
    assert abs(1 / (1 + exp(-prior)) - 0.3) < 0.05
    assert weights[0][1] > weights[1][1] > weights[2][1] > weights[3][1] > 0.5 and abs(weights[4][1]) < 0.2


def test_no_documents(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
