"""Token totals for every context limit, from an exact histogram of document lengths.

Documents are counted per encoded length, and sums over all longer lengths
answer what a limit would cut, without going back to the texts.  The sums run
in two levels, inside stretches of lengths and over the stretches' totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.byte_pairs import count_tokens, load_vocabulary
from ledgerline.llm.tables import Workspace, read_corpus

STRETCH = 1024


def length_histogram(counts: DataFrame) -> DataFrame:
    """``n_tokens, documents``: how many documents have each length."""
    return counts.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length that occurs would mean as a context limit.

    Returns ``context_limit, documents`` (of exactly that length),
    ``longer_documents``, ``share_whole`` (documents that fit; the limit is
    the quantile of that share), ``kept_tokens`` and ``cut_tokens`` when
    longer documents are truncated.  Between two lengths that occur, kept
    tokens rise evenly.  An empty histogram gives no rows.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    by_stretch = histogram.withColumn("stretch", F.floor(F.col("n_tokens") / STRETCH))
    longer_stretches = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = (by_stretch.groupBy("stretch").agg(F.sum("documents").alias("all_documents"), F.sum(tokens).alias("all_tokens"))
              .select("stretch", *[F.coalesce(F.sum(f"all_{x}").over(longer_stretches), F.lit(0)).alias(f"beyond_{x}")
                                   for x in ("documents", "tokens")],
                      *[F.sum(f"all_{x}").over(everything).alias(f"corpus_{x}") for x in ("documents", "tokens")]))
    longer = Window.partitionBy("stretch").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = (by_stretch.withColumn("near_documents", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
              .withColumn("near_tokens", F.coalesce(F.sum(tokens).over(longer), F.lit(0))).join(totals, "stretch"))
    longer_documents = F.col("beyond_documents") + F.col("near_documents")
    cut = F.col("beyond_tokens") + F.col("near_tokens") - longer_documents * F.col("n_tokens")
    return summed.select(
        F.col("n_tokens").alias("context_limit"), "documents", longer_documents.alias("longer_documents"),
        (1 - longer_documents / F.col("corpus_documents")).alias("share_whole"),
        (F.col("corpus_tokens") - cut).alias("kept_tokens"), cut.alias("cut_tokens"))


def context_limits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and truncated totals of the whole corpus for every length that occurs in it."""
    counts = count_tokens(read_corpus(spark, source_dir, "documents"), load_vocabulary(spark))
    return context_limits(Workspace(spark, "token_lengths").store(length_histogram(counts)))
