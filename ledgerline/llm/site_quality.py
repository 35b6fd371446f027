"""Document quality that also trusts what is known about a site.

A logistic classifier reads the shape of a text: its length, repetition, word
length and the shares of capitals, digits and symbols.  Its chances are then
averaged per host and per path of a host.  A sparse path is drawn towards its
host and a sparse host towards the whole corpus, as strongly as the spread
between sites warrants (empirical Bayes), and the path's level shifts the
document's own log-odds.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import Workspace, read_corpus
from ledgerline.llm.text_bytes import WordHasher, rows_of_words, text_buffers, white_space
from ledgerline.llm.toxicity import fit_curve

SAMPLE_DOCUMENTS = 12_000
KEPT_FROM = 0.3
FEATURES = 7


@cache
def _hasher() -> WordHasher:
    return WordHasher(white_space())


@cache
def _kinds() -> np.ndarray:
    """Per byte: 1 capital, 2 digit, 3 symbol other than sentence marks, 0 anything else."""
    kinds = np.zeros(256, np.int64)
    kinds[65:91], kinds[48:58] = 1, 2
    kinds[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~!"]] = 3
    return kinds


def text_shape(column: pa.Array) -> np.ndarray:
    """Per text: log words, distinct share, mean word bytes, shares of capitals, digits and symbols, repeated-word share."""
    bounds, data = text_buffers(column)
    found = np.zeros((len(column), FEATURES))
    for row, words in rows_of_words(column, _hasher()):
        if len(words):
            text = data[bounds[row]:bounds[row + 1]]
            kinds = sum(np.bincount(_kinds()[text[at:at + (1 << 20)]], minlength=4) for at in range(0, len(text), 1 << 20))
            found[row] = (np.log1p(len(words)), len(np.unique(words)) / len(words) ** 0.8, len(text) / len(words) / 10,
                          *(10 * np.minimum(kinds[1:] / len(text), 0.3)), (words[1:] == words[:-1]).mean() if len(words) > 1 else 0)
    return found


def _log_odds(chance: Column) -> Column:
    bounded = F.least(F.greatest(chance, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(bounded / (1 - bounded))


def fit_shape(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the classifier, from at most ``SAMPLE_DOCUMENTS`` labelled documents drawn by a hash."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("quality"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))

    @F.arrow_udf("array<double>")
    def shape(column: pa.Array) -> pa.Array:
        return pa.array(list(text_shape(column)))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").select("quality", shape("text").alias("shape")).toPandas()
    return fit_curve(np.stack(rows["shape"]), rows["quality"].to_numpy()) if len(rows) else np.zeros(FEATURES + 1)


def site_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """Per document: ``doc_id, evidence, site_level, score, kept``, all chances from 0 to 1.

    ``evidence`` is the classifier's chance of good quality, ``site_level``
    the shrunken mean of the document's path, ``score`` both together and
    ``kept`` whether it reaches ``KEPT_FROM``.  Null hosts and paths are sites
    of their own.  A text that is null or has no words scores on its site
    and the classifier's constant.  Without labels all evidence is 0.5.
    """
    weights = fit_shape(documents, labels)

    @F.arrow_udf("double")
    def chance(column: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(weights[0] + text_shape(column) @ weights[1:], -30, 30))))
    work = Workspace(documents.sparkSession, "site_quality")
    judged = work.store(documents.select(
        "doc_id", F.coalesce(host.cast("string"), F.lit("\0")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("\0")).alias("path"), chance("text").alias("evidence")))
    paths = work.store(judged.groupBy("host", "path").agg(F.count(F.lit(1)).alias("texts"), F.sum("evidence").alias("good"),
                                                          F.sum(F.col("evidence") ** 2).alias("squares")))
    hosts = paths.groupBy("host").agg(*[F.sum(x).alias(f"host_{x}") for x in ("texts", "good", "squares")])
    corpus = hosts.agg((F.sum("host_good") / F.sum("host_texts")).alias("corpus_level"),
                       *_pull("host_texts", "host_good", "host_squares", "host_pull"))
    within = paths.agg(*_pull("texts", "good", "squares", "path_pull"))
    host_level = (F.col("host_good") + F.col("host_pull") * F.col("corpus_level")) / (F.col("host_texts") + F.col("host_pull"))
    site_level = (F.col("good") + F.col("path_pull") * F.col("host_level")) / (F.col("texts") + F.col("path_pull"))
    levels = work.store(paths.join(hosts, "host").crossJoin(corpus).crossJoin(within).withColumn("host_level", host_level)
                        .select("host", "path", "corpus_level", site_level.alias("site_level")))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("site_level")) - _log_odds(F.col("corpus_level"))
    return (judged.join(levels, ["host", "path"])
            .select("doc_id", "evidence", "site_level", (1 / (1 + F.exp(-odds))).alias("score"))
            .withColumn("kept", F.col("score") >= KEPT_FROM))


def _pull(texts: str, good: str, squares: str, name: str) -> list[Column]:
    """How many texts the level above counts for: spread within sites over spread between them."""
    n, total = F.sum(texts), F.sum(good)
    inside = (F.sum(squares) - F.sum(F.col(good) ** 2 / F.col(texts))) / F.greatest(n - F.count(F.lit(1)), F.lit(1))
    between = (F.sum(F.col(good) ** 2 / F.col(texts)) - total ** 2 / n) / n - inside * F.count(F.lit(1)) / n
    return [F.least(F.lit(1e6), F.greatest(F.lit(1.0), inside / F.greatest(between, F.lit(1e-9)))).alias(name)]


def site_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; its source is the host and the source's section in one language the path."""
    return site_quality(read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "labels"),
                        F.col("source"), F.col("lang"))
