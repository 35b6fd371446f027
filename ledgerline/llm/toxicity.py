"""Toxicity from two Kneser-Ney models, one of toxic and one of ordinary texts.

The models tell how likely a word is after the word before it.  An expression
that few labelled documents hold says little by itself, so its discounted counts are
joined by backoff counts, which both classes share and which are split between
them as the next shorter expression is: a pair of words backs off to the second
word, a word to its first letters, and those to the share of toxic documents.
Inflected and compound insults are thus known by their stem.  Counts are of
documents, over all labelled ones.

A text's evidence is the difference of the two log-likelihoods, as a mean over
all its words and over its three most toxic different words.  A logistic curve,
fitted on labelled documents that the counts have not seen, turns both into a
chance.

Expressions that occur about as often in toxic texts as any other need no counts
of their own.  All the others are part of the model, at 16 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hash_filter import hash_filter, texts_of
from ledgerline.llm.tables import Workspace, read_corpus
from ledgerline.llm.text_bytes import WordHasher, blocks, lower_ascii, mix

#: Labelled documents that the logistic curve is fitted on, at most.
CURVE_DOCUMENTS = 12_000
#: Bytes of the word beginnings that a word backs off to.
STEMS = (4, 5, 6, 7)
DISCOUNT = 0.75
SHARED_COUNTS = 5.0
#: Standard deviations from the usual share of toxic documents that make an expression telling.
TELLING = 2.0
STRONGEST = 3
THRESHOLD = 0.3
#: Share of labels expected to be wrong.
WRONG_LABELS = 0.05
#: Expressions that a counting task gathers before it adds them up.
GATHERED = 1 << 21


@cache
def _hasher() -> WordHasher:
    """Words are runs of ASCII letters and of bytes of other alphabets, in lower case."""
    separators = np.ones(256, bool)
    separators[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
    return WordHasher(separators, lower_ascii())


def _rows_of_expressions(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Every row's number and the hashes of its expressions, a column per word.

    The rows of the matrix are the word's beginnings, the word, and the word
    with the one before it; 0 stands for none.
    """
    hasher, held_row, held = _hasher(), -1, []
    for block in blocks(column, hasher.separator):
        words, counts = hasher.words(block)
        found = np.zeros((len(STEMS) + 2, len(words)), np.uint64)
        if len(words):
            inside = ~hasher.separator[block.data]
            begins, row_starts = inside.copy(), block.bounds[:-1][block.bounds[:-1] < len(inside)]
            begins[1:] &= ~inside[:-1]
            begins[row_starts] = inside[row_starts]
            starts = np.flatnonzero(begins)
            lengths = np.add.reduceat(inside, starts, dtype=np.int64)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(hasher.codes[block.data] * hasher.powers[:len(inside)])])
            for level, size in enumerate(STEMS):
                longer = np.flatnonzero(lengths > size)
                at = starts[longer]
                found[level, longer] = mix((sums[at + size] - sums[at]) * hasher.inverses[at] + np.uint64(size))
            found[-2] = words
            found[-1, 1:] = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
        ends = np.cumsum(counts)
        for row, start, end in zip(block.rows.tolist(), (ends - counts).tolist(), ends.tolist()):
            if start < end:
                found[-1, start] = 0
            if row != held_row:
                if held:
                    yield held_row, np.hstack(held)
                held_row, held = row, []
            held.append(found[:, start:end])
    if held:
        yield held_row, np.hstack(held)


class ToxicityModel(NamedTuple):
    """Discounted counts of the telling expressions, the usual share of toxic documents, and the curve's intercept and slopes."""

    #: Sorted hashes, and a table of the places that they take by their last bits.
    expressions: np.ndarray
    places: np.ndarray
    toxic: np.ndarray
    both: np.ndarray
    share: float
    curve: np.ndarray

    def gains(self, expressions: np.ndarray) -> np.ndarray:
        """Per word, the log-likelihood in toxic texts less that in ordinary ones."""
        likely = self.places[(expressions & np.uint64(len(self.places) - 1)).astype(np.int64)]
        share = np.full(expressions.shape[1], self.share)
        for level in range(len(expressions)):
            at = np.flatnonzero(likely[level])
            if len(at):
                cell = np.minimum(np.searchsorted(self.expressions, expressions[level, at]), len(self.expressions) - 1)
                known = self.expressions[cell] == expressions[level, at]
                at, cell = at[known], cell[known]
                share[at] = (self.toxic[cell] + SHARED_COUNTS * share[at]) / (self.both[cell] + SHARED_COUNTS)
        return np.log(share / (1 - share)) - np.log(self.share / (1 - self.share))

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Per text: the mean gain of its words, and that of its strongest different words."""
        found = np.zeros((len(column), 2))
        for row, expressions in _rows_of_expressions(column):
            if expressions.shape[1]:
                gains = self.gains(expressions)
                order = np.flatnonzero(gains > 0)
                order = order[np.argsort(-gains[order], kind="stable")]
                first = np.sort(np.unique(expressions[-2, order], return_index=True)[1])[:STRONGEST]
                found[row] = gains.mean(), gains[order[first]].sum() / STRONGEST
        return found

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.evidence(column) @ self.curve[1:], -30, 30)))


def _counted(pairs=None):
    """Arrow function: how many toxic and ordinary documents hold each expression.

    Without ``pairs``, a broadcast filter of the pairs to count, it counts pairs only.
    """
    def added_up(gathered: dict[int, list]) -> Iterator[pa.RecordBatch]:
        # A batch per label: sorting plain hashes takes a fraction of the memory that it takes to carry labels along.
        for label, held in gathered.items():
            if held:
                hashes = np.concatenate(held)
                held.clear()
                found, counts = np.unique(hashes, return_counts=True)
                none = np.zeros_like(counts)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts if label else none),
                                                  pa.array(none if label else counts)], ["expression", "toxic", "ordinary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = {0: [], 1: []}, 0
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for row, expressions in _rows_of_expressions(batch.column("text")):
                own = expressions[-1]
                if pairs is not None:
                    own = np.concatenate([expressions[:-1].ravel(), own[pairs.value.may_hold(own)]])
                own = np.unique(own)
                gathered[int(toxic[row])].append(own[own > 0])
                size += len(own)
                if size > GATHERED:
                    yield from added_up(gathered)
                    size = 0
        yield from added_up(gathered)
    return run


def fit_curve(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression for labels of which ``WRONG_LABELS`` are wrong either way.

    Fisher scoring from an ordinary fit, with a weak pull to zero and steps
    halved until they help.  Allowing for wrong labels keeps the curve steep: toxic labels on
    harmless texts would else drag the threshold down to them.
    """
    rows = np.column_stack([np.ones(len(labels)), evidence])
    pull, curve = 1e-3, np.zeros(rows.shape[1])

    def chances(at: np.ndarray, wrong: float) -> tuple[np.ndarray, np.ndarray]:
        plain = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        return plain, np.clip(wrong + (1 - 2 * wrong) * plain, 1e-12, 1 - 1e-12)

    def loss(at: np.ndarray, wrong: float) -> float:
        seen = chances(at, wrong)[1]
        return pull / 2 * at @ at - np.log(np.where(labels > 0.5, seen, 1 - seen)).sum()

    for wrong in (0.0, WRONG_LABELS):
        for _ in range(60):
            plain, seen = chances(curve, wrong)
            change, spread = (1 - 2 * wrong) * plain * (1 - plain), seen * (1 - seen)
            slope = rows.T @ ((labels - seen) * change / spread) - pull * curve
            bend = rows.T @ (rows * (change ** 2 / spread)[:, None]) + pull * np.eye(len(curve))
            step, before = np.linalg.solve(bend, slope), loss(curve, wrong)
            while np.abs(step).max() > 1e-6 and loss(curve + step, wrong) > before:
                step = step / 2
            if np.abs(step).max() <= 1e-6:
                break
            curve = curve + step
    return curve


def _telling_counts(texts: DataFrame, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The expressions of :class:`ToxicityModel`, their places and counts; only telling ones reach the driver.

    Most pairs of words occur once.  Only those that two toxic documents hold
    are counted in all texts; the others are scored by their second word.
    """
    shape = "expression long, toxic long, ordinary long"
    repeated = (texts.where("toxic = 1").mapInArrow(_counted(), shape).groupBy("expression")
                .agg(F.sum("toxic").alias("toxic")).where("toxic > 1"))
    pairs = texts.sparkSession.sparkContext.broadcast(hash_filter(repeated, F.col("expression")))
    toxic, ordinary = (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) for name in ("toxic", "ordinary"))
    documents = F.col("toxic") + F.col("ordinary")
    distance = F.abs(F.col("toxic") - documents * share) / F.sqrt(documents * share * (1 - share))
    rows = (texts.mapInArrow(_counted(pairs), shape)
            .groupBy("expression").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
            .where((documents > 1) & (distance > TELLING))
            .select("expression", toxic.cast("float").alias("toxic"), (toxic + ordinary).cast("float").alias("both")).toPandas())
    expressions = rows["expression"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(expressions)
    places = np.zeros(1 << max(16, (8 * len(order)).bit_length()), bool)
    places[(expressions & np.uint64(len(places) - 1)).astype(np.int64)] = True
    return expressions[order], places, rows["toxic"].to_numpy(np.float32)[order], rows["both"].to_numpy(np.float32)[order]


def fit_toxicity(documents: DataFrame, labels: DataFrame, curve_documents: int = CURVE_DOCUMENTS) -> ToxicityModel:
    """Learn from all labelled documents (``doc_id``, ``toxic`` 0 or 1; null labels are left out).

    Four in five of them are counted.  The logistic curve is fitted on the
    others, at most ``curve_documents`` of them, the first by a hash of
    ``doc_id``.  Other columns are ignored.  Without any label every text
    scores near 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    # The join is a shuffle at every size, as labels grow with the corpus.
    labelled = Workspace(documents.sparkSession, "toxicity").store(texts_of(documents, known).join(known.hint("merge"), "doc_id"))
    kept_back = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    counted = labelled.where(~kept_back)
    toxic, count = counted.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    share = (toxic + 1) / (count + 2)
    telling = _telling_counts(counted.select("text", "toxic"), share)
    model = ToxicityModel(*telling, share, np.zeros(3))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = sent.value.evidence(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(evidence[:, 0]), pa.array(evidence[:, 1])],
                                             ["toxic", "whole", "strongest"])
    sample = labelled.where(kept_back).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(curve_documents)
    seen = (labelled.join(sample, "doc_id", "left_semi").select("text", "toxic")
            .mapInArrow(judged, "toxic long, whole double, strongest double").toPandas())
    curve = fit_curve(seen[["whole", "strongest"]].to_numpy(float), seen["toxic"].to_numpy(float)) if len(seen) else np.array([-5.0, 0, 0])
    return model._replace(curve=curve)


def toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Chance from 0 to 1 that a text is toxic; a null or empty text scores as one without known words."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(column))
    return score(text)


def remainder(doc_id: Column, divisor: int) -> Column:
    """A document's fixed fold: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def toxicity_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; one in four labelled documents is held out of the learning.

    Returns ``doc_id, held_out, score, predicted`` (1 from a score of 0.3);
    no documents give no rows.
    """
    documents, held_out = read_corpus(spark, source_dir, "documents"), remainder(F.col("doc_id"), 4) == 2
    model = fit_toxicity(documents, read_corpus(spark, source_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
