"""Totals per context limit, and conversations rebuilt from quotations."""

from __future__ import annotations

import random

from ledgerline.llm.quote_threads import quote_threads
from ledgerline.llm.token_lengths import context_limits, length_histogram


def test_totals_equal_plain_sums(spark):
    rng = random.Random(2)
    lengths = [0, 0, 5, 70_000] + [rng.randrange(4000) for _ in range(500)]
    counts = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    found = context_limits(length_histogram(counts)).collect()
    assert {r.context_limit for r in found} == set(lengths)
    for r in found:
        kept = sum(min(n, r.context_limit) for n in lengths)
        assert (r.documents, r.longer_documents) == (lengths.count(r.context_limit), sum(n > r.context_limit for n in lengths))
        assert (r.kept_tokens, r.cut_tokens) == (kept, sum(lengths) - kept)
        assert abs(r.share_whole - sum(n <= r.context_limit for n in lengths) / len(lengths)) < 1e-12
    assert context_limits(length_histogram(counts.limit(0))).count() == 0


def test_replies_find_what_they_quote(spark):
    # Made-up messages: a chain of three, a reply that trims its quotation, a quotation of nothing known, odd rows.
    messages = [
        (1, "Shall we meet?"), (2, "Yes,  gladly.\n> Shall we meet?"), (3, "Good.\n> yes, gladly.\n> > Shall we MEET?"),
        (4, "Where?\n> Good."), (5, "Who said that?\n> Nobody."), (6, None), (7, ""), (8, "> "), (9, "Shall we meet?"),
    ]
    found = {r.message_id: r for r in quote_threads(
        spark.createDataFrame([(*m, "x") for m in messages], "message_id long, text string, depth string")).collect()}
    assert {i: r.parent_id for i, r in found.items()} == {1: None, 2: 1, 3: 2, 4: 3, 5: None, 6: None, 7: None, 8: None, 9: None}
    assert {i for i, r in found.items() if r.conversation_id == 1} == {1, 2, 3, 4}
    assert (found[3].text, found[3].depth, found[5].text) == ("Good.", 2, "Who said that?")


def test_replies_that_quote_one_message_come_in_order(spark):
    # Made-up messages: a conversation whose ids do not follow its turns, and two that only quote each other.
    ids, said = [40, 12, 77, 5, 63, 31, 8], ["One?", "Two.", "Three.", "Four.", "Five.", "Six.", "Seven."]
    turns = [(i, text if not k else f"{text}\n> {said[k - 1]}") for k, (i, text) in enumerate(zip(ids, said))]
    circle = [(90, "Ping.\n> Pong."), (91, "Pong.\n> Ping.")]
    found = quote_threads(spark.createDataFrame(turns + circle, "message_id long, text string")).collect()
    assert [(r.message_id, r.depth) for r in found if r.conversation_id == 5] == [(i, k) for k, i in enumerate(ids)]
    assert [(r.message_id, r.depth, r.parent_id) for r in found if r.conversation_id == 90] == [(90, 0, None), (91, 1, 90)]


def test_short_replies_stay_in_their_conversations(spark):
    # Made-up messages: two conversations with equal replies, whose last messages quote less than what they answer did.
    messages = [
        (1, "Tea?"), (2, "Yes.\n> Tea?"), (3, "Thanks.\n> Yes.\n> > Tea?"), (4, "Bye.\n> Thanks.\n> > Yes.\n> > > Tea?"),
        (11, "Cake?"), (12, "No.\n> Cake?"), (13, "Thanks.\n> No.\n> > Cake?"), (14, "Soon.\n> Thanks.\n> > No."),
        (20, "Hello."), (19, "Hello.\n> Hello.\n> > Gone."),
    ]
    found = {r.message_id: r for r in quote_threads(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert {i: r.parent_id for i, r in found.items()} == {
        1: None, 2: 1, 3: 2, 4: 3, 11: None, 12: 11, 13: 12, 14: 13, 20: None, 19: 20}
    assert {i for i, r in found.items() if r.conversation_id == 11} == {11, 12, 13, 14}
