"""Language identification by the nearest of several centroids per language.

A text becomes a vector of weighted letter trigrams: byte trigrams of the
lower-cased text, with everything but letters read as a space, hashed into a
fixed number of cells, their logarithmic counts times inverse document
frequency, scaled to length one.  Each language has several centroids from
spherical k-means over a sample.  The closest centroid by cosine gives the
language; a text much further from it than nearly all texts it was made from
is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import Workspace, read_corpus
from ledgerline.llm.text_bytes import blocks, white_space
from ledgerline.llm.toxicity import remainder

CELLS = 2048
#: Sampled texts per language and languages that a model learns, at most.
SAMPLE_PER_LANGUAGE = 800
LANGUAGES = 200
CENTROIDS = 4
#: A text is rejected below this share of the similarity that 99 of 100 sampled texts reach,
REJECTED_SHARE = 0.5
#: lowered for texts of fewer different trigrams than this, which are less alike by nature.
#: Below a tenth of it, a text says too little to be rejected.
FULL_TRIGRAMS = 100


@cache
def _folded() -> np.ndarray:
    table = np.full(256, 32, np.uint32)
    for upper in range(65, 91):
        table[upper] = table[upper + 32] = upper + 32
    table[128:] = np.arange(128, 256)
    return table


def trigram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows: the first row's number and the hashed trigram counts of each row."""
    for block in blocks(column, white_space()):
        letters = _folded()[block.data]
        rows = np.repeat(np.arange(len(block.rows)), np.diff(block.bounds))
        codes = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
        whole = (letters[1:-1] != 32) & (rows[:-2] == rows[2:]) if len(letters) > 2 else np.zeros(0, bool)
        cells = (codes[whole] * np.uint32(2654435761)) >> np.uint32(32 - 11) if len(letters) > 2 else np.zeros(0, np.int64)
        at = rows[:-2][whole] * CELLS + cells if len(letters) > 2 else np.zeros(0, np.int64)
        yield int(block.rows[0]), np.bincount(at.astype(np.int64), minlength=len(block.rows) * CELLS).reshape(-1, CELLS)


def vectors(column: pa.Array, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows as unit vectors (zero for a text without letters); a long text's blocks are summed."""
    def scaled(counts: np.ndarray) -> np.ndarray:
        found = np.log1p(counts).astype(np.float32) * weights
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    first, held = 0, None
    for row, counts in trigram_counts(column):
        if held is not None and row == first:
            held = held + counts
            continue
        if held is not None:
            yield first, scaled(held)
        first, held = row, counts
    if held is not None:
        yield first, scaled(held)


class LanguageModel(NamedTuple):
    """Trigram weights and, per centroid, its language, vector and least similarity."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray


def _sampled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.zeros((batch.num_rows, CELLS), np.float32)
        for row, unit in vectors(batch.column("text"), np.ones(CELLS, np.float32)):
            found[row:row + len(unit)] = unit
        flat = pa.array(found.ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.ListArray.from_arrays(
                pa.array(np.arange(0, (batch.num_rows + 1) * CELLS, CELLS, dtype=np.int32)), flat)], ["lang", "cells"])


def _centroids(weights: np.ndarray):
    """Pandas function: spherical k-means over the sampled texts of one language."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows["cells"]) * weights
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        points = points[np.lexsort(points.T[:8])]
        centres = points[np.linspace(0, len(points) - 1, min(CENTROIDS, len(points))).astype(int)]
        for _ in range(12):
            nearest = (points @ centres.T).argmax(axis=1)
            sums = np.stack([points[nearest == k].sum(axis=0) for k in range(len(centres))])
            filled = np.linalg.norm(sums, axis=1) > 0
            centres = sums[filled] / np.linalg.norm(sums[filled], axis=1, keepdims=True)
        if not len(centres):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        near = points @ centres.T
        least = [float(np.quantile(near[near.argmax(axis=1) == k, k], 0.01)) if (near.argmax(axis=1) == k).any() else 0.0
                 for k in range(len(centres))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres), "least": least})
    return run


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Uses about ``SAMPLE_PER_LANGUAGE`` texts, drawn by a hash of the text, of
    each of the ``LANGUAGES`` most frequent languages.
    """
    spark = documents.sparkSession
    known = documents.select("text", "lang").where("text is not null and lang is not null")
    sizes = F.broadcast(known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
                        .orderBy(F.desc("texts"), "lang").limit(LANGUAGES))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("texts") < SAMPLE_PER_LANGUAGE * (1 << 20)
    sample = Workspace(spark, "languages").store(
        known.join(sizes, "lang").where(drawn).select("lang", "text")
        .mapInArrow(_sampled_counts, "lang string, cells array<float>"))
    holding = (sample.select(F.posexplode("cells").alias("cell", "value")).where("value > 0")
               .groupBy("cell").agg(F.count(F.lit(1)).alias("texts")).toPandas())
    texts, frequency = sample.count(), np.zeros(CELLS)
    frequency[holding["cell"]] = holding["texts"]
    weights = np.log((1 + texts) / (1 + frequency)).astype(np.float32) + np.float32(0.1)
    found = (sample.groupBy("lang").applyInPandas(_centroids(weights), "lang string, centroid array<float>, least double")
             .toPandas().sort_values(["lang", "least"]))
    centroids = np.stack(found["centroid"]).astype(np.float32) if len(found) else np.zeros((0, CELLS), np.float32)
    return LanguageModel(weights, found["lang"].tolist(), centroids, found["least"].to_numpy(float))


def language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct of ``lang``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0 and
    rejected, as is every text when nothing was learned.
    """
    sent = spark.sparkContext.broadcast(model)
    shape = "struct<lang: string, score: double, rejected: boolean>"

    @F.arrow_udf(shape)
    def nearest(column: pa.Array) -> pa.Array:
        model = sent.value
        best, score, known = np.zeros(len(column), np.int64), np.zeros(len(column)), np.zeros(len(column))
        for row, unit in vectors(column, model.weights):
            cosines = unit @ model.centroids.T
            best[row:row + len(unit)] = cosines.argmax(axis=1)
            score[row:row + len(unit)] = cosines.max(axis=1)
            known[row:row + len(unit)] = (unit > 0).sum(axis=1) / FULL_TRIGRAMS
        least = REJECTED_SHARE * model.least[best] * np.sqrt(np.minimum(known, 1.0))
        return pa.StructArray.from_arrays(
            [pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(np.clip(score, 0.0, 1.0)),
             pa.array((score < least) & (known >= 0.1))], ["lang", "score", "rejected"])
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(unknown)


def languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; one in five documents is held out of the learning.

    Returns ``doc_id, held_out, lang_pred, score, rejected``.
    """
    documents, held_out = read_corpus(spark, source_dir, "documents"), remainder(F.col("doc_id"), 5) == 0
    found = language(F.col("text"), fit_languages(documents.where(~held_out)), spark)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
