"""Conversations rebuilt from messages that quote what they answer.

Lines that start with ``>`` quote another message, ``> >`` what that one
quoted.  With one level of marks taken off, a message's quotation is the
message it answers, so normalised texts are hashed and joined to find it.
Linked messages form a conversation, without quotes and in order of replies:
how many answers lie between a message and the first one, however much of
them its quotation keeps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import Workspace

MARK = r"^\s*>\s?"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n")


def _fingerprint(lines: Column) -> Column:
    """Hash of a passage whatever its case, spacing and empty lines; null for one without text.

    Marks stay part of the passage, written without spaces.
    """
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(F.array_join(lines, "\n")), r">\s*", ">"), r"\s+", " "))
    return F.when(plain != "", F.sha2(plain, 256))


def _level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, r"^(\s*>)*", 0), r"\s", ""))


def _by_levels(lines: Column) -> Column:
    """Fingerprints of a passage with 1, 2, ... of its quote levels kept, and last of the whole, which only equals another whole."""
    def fingerprints(rows: Column) -> Column:
        deepest = F.coalesce(F.array_max(F.transform(rows, lambda x: x["level"])), F.lit(0)) + 1
        kept = F.transform(F.sequence(F.lit(1), deepest), lambda n: F.struct(
            _fingerprint(F.transform(F.filter(rows, lambda x: x["level"] < n), lambda x: x["line"])).alias("key"), n.alias("levels")))
        whole = F.concat(F.lit("whole "), _fingerprint(F.transform(rows, lambda x: x["line"])))
        return F.concat(kept, F.array(F.struct(whole.alias("key"), (deepest + 1).alias("levels"))))

    # Inside an outer array the lines are split and measured once, not once per level.
    rows = F.transform(lines, lambda x: F.struct(x.alias("line"), _level(x).alias("level")))
    return F.transform(F.array(rows), fingerprints)[0]


def reply_order(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The links (``message_id, parent_id``), and per linked message its ``first`` message and ``depth``, the answers up to it.

    Every message jumps to its parent, then as far again in each round, so
    the rounds grow with the logarithm of the longest conversation.  Messages
    that answer each other in a circle have no first one: no round frees them,
    and the smallest id of the circle loses its link.
    """
    jumps = store(links.select("message_id", F.col("parent_id").alias("first"), F.lit(1).cast("long").alias("depth"),
                               F.col("parent_id").alias("least"), F.lit(True).alias("moved")))
    reach, moved, before = 1, -1, -2
    while moved and not (moved == before and reach >= moved):
        onward = jumps.select(F.col("message_id").alias("at"), F.col("first").alias("next"), F.col("depth").alias("more"),
                              F.col("least").alias("lower"))
        jumps = store(jumps.join(onward, jumps["first"] == onward["at"], "left").select(
            "message_id", F.coalesce("next", "first").alias("first"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.least("least", "lower").alias("least"), F.col("at").isNotNull().alias("moved")))
        reach, before, moved = reach * 2, moved, jumps.where("moved").count()
    if not moved:
        return links, jumps.select("message_id", "first", "depth")
    inside = jumps.where("moved").select(F.col("first").alias("message_id")).distinct()
    cut = jumps.join(inside, "message_id").select(F.col("least").alias("message_id")).distinct()
    return reply_order(store(links.join(cut, "message_id", "left_anti")), store)


def quote_threads(messages: DataFrame) -> DataFrame:
    """Per message: ``conversation_id, depth, message_id, parent_id, text``.

    ``messages`` has a unique ``message_id`` (long) and ``text``; other
    columns are ignored.  ``text`` comes back without quoted lines, ``depth``
    counts the answers from the conversation's first message (0) to this one,
    ``parent_id`` is the answered message (the smallest id if several are
    equal, never the message itself, null if none is found) and
    ``conversation_id`` the smallest id of the linked messages.  Where the
    whole quotation is no message, both are compared without their deepest
    quote levels, and the message that agrees in the most levels is taken.
    Rows are sorted by conversation and depth.
    A null or empty text is a conversation of its own.
    """
    work = Workspace(messages.sparkSession, "quote_threads")
    lines = _lines(F.col("text"))
    quoted = F.transform(F.filter(lines, lambda x: x.rlike(MARK)), lambda x: F.regexp_replace(x, MARK, ""))
    own = F.filter(lines, lambda x: ~x.rlike(MARK))
    read = work.store(messages.select(
        "message_id", F.trim(F.array_join(own, "\n")).alias("own_text"),
        _by_levels(lines).alias("said"), _by_levels(quoted).alias("answers")))

    def keys(passages: str) -> DataFrame:
        return read.select("message_id", F.explode(passages).alias("passage")).select(
            "message_id", "passage.key", "passage.levels").where("key is not null")

    originals = work.store(keys("said").select("key", F.col("message_id").alias("parent_id")).distinct()
                           .withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("parent_id")))
                           .where("place <= 2").drop("place"))
    best = F.min(F.struct((-F.col("levels")).alias("levels"), "parent_id"))
    parents = work.store(keys("answers").join(originals, "key").where("parent_id <> message_id")
                         .groupBy("message_id").agg(best.alias("best")).select("message_id", "best.parent_id"))
    parents, places = reply_order(parents, work.store)
    smallest = places.groupBy("first").agg(F.min("message_id").alias("smallest"))
    return (read.select("message_id", "own_text").join(parents, "message_id", "left").join(places, "message_id", "left")
            .withColumn("first", F.coalesce("first", "message_id")).join(smallest, "first", "left")
            .select(F.least("first", "smallest").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "message_id", "parent_id", F.col("own_text").alias("text"))
            .orderBy("conversation_id", "depth", "message_id"))
