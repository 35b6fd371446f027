"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words.  Slot i gets the
golden-ratio point frac(i * 0.618...), and the source whose stretch of the
cumulative target shares holds that point fills it; any run of slots is
therefore close to the targets.  The slots of a source are ranked, and the
k-th one takes the k-th block of the source's documents in shuffled order.
Blocks that the points leave out, mostly of small sources, get slots at the
end, so every source reaches its target.  A source whose target is larger than
its text starts over, up to three times.

Everything is DataFrame work.  Ranks and positions are counted in two levels
(inside small buckets, then over bucket totals), so a source that holds most
of the corpus is never sorted by one task.  Only tables with one row per
source or per bucket pass a window that is not split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import Workspace, read_corpus

BLOCK_WORDS = 256
MOST_PASSES = 3
GOLDEN = 0.6180339887498949
SHARE_CELLS = 1024
BUCKET_ROWS = 512


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: ``source, source_no, source_size, target, share_from, share_to``.

    Sources in code-point order (null last) weigh 1, 2, 3 and so on in turn,
    and share the sum of all sizes.  A target stops at three times its
    source's size; the excess goes to the others by weight.  That is one
    level of words per weight for all uncapped sources, found by going
    through the sources in the order in which a rising level caps them.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name, by_cap = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left_words = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
               .withColumn("cap", F.col("source_size") * MOST_PASSES)
               .withColumn("total", F.sum("source_size").over(everything))
               .withColumn("level", left_words / left_weight)
               .withColumn("capped", F.col("cap") / F.col("weight") <= F.col("level")))
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(level * F.col("weight"))
    share = F.when(F.col("total") > 0, F.sum("target").over(earlier) / F.col("total")).otherwise(F.lit(0.0))
    return (sources.withColumn("target", target).withColumn("share_to", share)
            .withColumn("share_from", F.coalesce(F.lag("share_to").over(Window.orderBy("source_no")), F.lit(0.0)))
            .select("source", "source_no", "source_size", "target", "share_from", "share_to"))


def _ranked_slots(spark: SparkSession, sources: DataFrame, words: int, work: Workspace) -> DataFrame:
    """``slot, source_no, block``: which block of which source fills each slot.

    There are some more slots than the words need, for sources which the
    sequence serves late.  Blocks that still have none follow after the last
    slot, where the sources take turns; their slot numbers can have gaps.
    """
    needed = -(-words // BLOCK_WORDS)
    dealt = needed + needed // 64 + 64 if words else 0
    slots = spark.range(dealt).withColumnRenamed("id", "slot")
    point = F.pmod(F.col("slot") * GOLDEN, F.lit(1.0))
    cells = sources.where("share_to > share_from").select(
        "source_no", "share_from", "share_to",
        F.explode(F.sequence(F.floor(F.col("share_from") * SHARE_CELLS), F.floor(F.col("share_to") * SHARE_CELLS))).alias("cell"))
    filled = work.store(
        slots.withColumn("point", point).withColumn("cell", F.floor(F.col("point") * SHARE_CELLS)).join(cells, "cell")
        .where("point >= share_from and point < share_to")
        .select("slot", "source_no", F.floor(F.col("slot") / BUCKET_ROWS).alias("bucket")))
    totals = filled.groupBy("source_no", "bucket").agg(F.count(F.lit(1)).alias("slots"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "bucket", F.coalesce(F.sum("slots").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("source_no", "bucket").orderBy("slot"))
    ranked = filled.withColumn("inside", inside).join(totals, ["source_no", "bucket"]).select(
        "slot", "source_no", (F.col("before") + F.col("inside") - 1).alias("block"))

    served = filled.groupBy("source_no").agg(F.count(F.lit(1)).alias("slots"))
    blocks, has = F.ceil(F.floor("target") / BLOCK_WORDS), F.coalesce("slots", F.lit(0))
    left_out = (sources.join(served, "source_no", "left").select("source_no", has.alias("has"), blocks.alias("blocks"))
                .where("has < blocks")
                .select("source_no", "has", F.explode(F.sequence("has", F.col("blocks") - 1)).alias("block")))
    turn = (F.col("block") - F.col("has")) * sources.count() + F.col("source_no") - 1
    return ranked.unionByName(left_out.select((turn + dealt).alias("slot"), "source_no", "block"))


def _positions(sizes: DataFrame, documents: int) -> DataFrame:
    """Adds ``position``: the words of the source that precede a document in shuffled order."""
    buckets = documents // BUCKET_ROWS + 1
    dealt = (sizes.where("size > 0").withColumn("draw", F.xxhash64("doc_id"))
             .withColumn("bucket", F.pmod("draw", F.lit(buckets))))
    totals = dealt.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(totals, ["source_no", "bucket"])
            .select("doc_id", "source_no", "size", "source_size", "target",
                    (F.col("before") + F.col("inside")).alias("position")))


class SourceMix:
    """The mix of one corpus: ``sizes`` has a row per document, ``schedule`` the pieces per slot."""

    def __init__(self, documents: DataFrame):
        spark = documents.sparkSession
        work = Workspace(spark, "source_mix")
        measured = work.store(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
        sources = work.store(source_targets(measured))
        named = sources.withColumnRenamed("source", "name")
        #: doc_id, source_no, size, source_size, target
        self.sizes = measured.join(named, measured["source"].eqNullSafe(named["name"])).select(
            "doc_id", "source_no", "size", "source_size", "target")
        rows, words = measured.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        slots = _ranked_slots(spark, sources, words, work)

        place, stop = F.col("place"), F.floor("target")
        passes = F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))).alias("turn")
        placed = (_positions(self.sizes, rows).select("*", passes)
                  .withColumn("place", F.col("position") + F.col("turn") * F.col("source_size")).where(place < stop)
                  .withColumn("until", F.least(place + F.col("size"), stop)))
        pieces = placed.withColumn("block", F.explode(F.sequence(
            F.floor(place / BLOCK_WORDS), F.floor((F.col("until") - 1) / BLOCK_WORDS))))
        start = F.greatest(place, F.col("block") * BLOCK_WORDS)
        end = F.least("until", (F.col("block") + 1) * BLOCK_WORDS)
        #: slot, source_no, doc_id, first_word (within the document), words
        self.schedule = pieces.join(slots, ["source_no", "block"]).select(
            "slot", "source_no", "doc_id", (start - place).alias("first_word"), (end - start).alias("words"))

    def taken(self) -> DataFrame:
        """Per document: its sizes, its source's target and the words the mix takes from it."""
        taken = self.schedule.groupBy("doc_id").agg(F.sum("words").alias("taken"))
        return self.sizes.join(taken, "doc_id", "left").select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes its words (rounded up), all columns kept."""
    copies = SourceMix(documents).taken().where("taken > 0").select(
        "doc_id", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))).alias("_copy"))
    return documents.join(copies, "doc_id").select(*[documents[name] for name in documents.columns])


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each.

    ``documents`` has a unique ``doc_id``, ``source`` and ``text``; other
    columns are ignored.  A null source is a source of its own; a text that
    is null or has no words has size 0 and is never taken.  No documents give
    no rows, and equal input gives equal output.
    """
    return SourceMix(read_corpus(spark, source_dir, "documents")).taken()
