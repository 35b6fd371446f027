"""Near-duplicate groups by MinHash with sequential Bayesian verification.

Texts whose sets of word shingles overlap by at least a threshold (Jaccard)
are linked, and linked texts form groups.  The work goes:

1. one pass over the texts makes a MinHash signature per document and a
   digest of its shingle set; equal sets collapse to one representative, so a
   group of exact copies costs one row from here on;
2. signatures are cut into bands; documents that agree in a band meet in a
   bucket, and each is paired with the bucket's smallest document only;
3. a pair's signatures are compared batch by batch.  After each batch the
   posterior of its similarity tells whether it may still reach the
   threshold; when that chance falls under ``miss_probability`` it is dropped;
4. survivors are confirmed on their full shingle sets;
5. buckets whose documents are not yet in one group get their remaining
   pairs between different groups checked the same way, in tiles of bounded
   size that return only the links that join groups; no connection that a
   bucket offers is lost.

Links are missed only where two similar texts share no band, about 3 in
100,000 pairs at exactly 0.8, or by a wrong drop in step 3.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hash_filter import texts_of
from ledgerline.llm.tables import Workspace, read_corpus
from ledgerline.llm.text_bytes import WordHasher, lower_ascii, mix, rows_of_words, white_space
from ledgerline.operators.components import link_components

HASHES = 128
BAND_ROWS = 4
BANDS = 20
COMPARED_AT_ONCE = 32
TILE = 256
_CHUNK = 2048


@cache
def _multipliers() -> np.ndarray:
    return (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


@cache
def _hasher() -> WordHasher:
    return WordHasher(white_space(), lower_ascii())


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - size + 1 + k])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the hash functions."""
    narrow, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(narrow), _CHUNK):
        np.minimum(least, (_multipliers()[:, None] * narrow[start:start + _CHUNK]).min(axis=1), out=least)
    return least


def _signed(values: list | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _summaries(size: int):
    """Arrow function: per document its set's size and digest, signature and band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            counts, digests = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            signatures = np.zeros((n, HASHES), np.uint32)
            for row, words in rows_of_words(batch.column("text"), _hasher()):
                shingles = shingle_set(words, size)
                counts[row] = len(shingles)
                digests[row] = shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(size)).sum(dtype=np.uint64)
                signatures[row] = signature(shingles)
            keys = np.full((n, BANDS), np.arange(BANDS), np.uint64)
            for k in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signatures[:, k:BANDS * BAND_ROWS:BAND_ROWS])
            short = signatures.astype(np.uint16)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts), _signed(digests[:, 0].copy()), _signed(digests[:, 1].copy()),
                pa.array([row.tobytes() for row in short], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)),
                                         _signed(keys.ravel())),
            ], ["doc_id", "n_shingles", "digest_a", "digest_b", "signature", "bands"])
    return run


def _sets(size: int):
    """Arrow function: the full shingle set of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingle_set(words, size) for _, words in rows_of_words(part.column("text"), _hasher())]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), _signed(np.concatenate(sets)))],
                    ["doc_id", "shingles"])
    return run


def least_matches(compared: int, threshold: float, miss_probability: float) -> int:
    """Fewest matches among ``compared`` hashes with which a pair may go on.

    With an even prior, the chance that the similarity reaches the threshold
    after m matches in n is P(Binomial(n + 1, threshold) <= m).
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if chance >= miss_probability:
            return m
    return compared


class PairFilter:
    """Drops pairs of signatures batch by batch, once the threshold is out of reach."""

    def __init__(self, threshold: float, miss_probability: float):
        self.needed = {n: least_matches(n, threshold, miss_probability)
                       for n in range(COMPARED_AT_ONCE, HASHES + 1, COMPARED_AT_ONCE)}

    def survivors(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Positions of the rows of ``b`` that may still be similar to ``a`` (one row, or one per row of ``b``)."""
        going, matches = np.arange(len(b)), np.zeros(len(b), np.int64)
        for n, least in self.needed.items():
            part = slice(n - COMPARED_AT_ONCE, n)
            matches += ((a[part] if a.ndim == 1 else a[going, part]) == b[going, part]).sum(axis=1)
            stay = matches >= least
            going, matches = going[stay], matches[stay]
        return going


def _unpacked(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, HASHES)


def _promising(threshold: float, miss_probability: float):
    """Arrow function: keeps the pairs whose signatures leave the threshold within reach."""
    pairs = PairFilter(threshold, miss_probability)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_unpacked(batch.column(name).to_pylist()) for name in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).take(pa.array(pairs.survivors(a, b)))
    return run


def _rivals(rows: pd.DataFrame, group: np.ndarray, i: int) -> np.ndarray:
    """Rows after row ``i`` that stand in another group; between two tiles, only those of the other tile."""
    within = rows["low_tile"].iloc[0] == rows["high_tile"].iloc[0]
    ids, tile = rows["doc_id"].to_numpy(), rows["tile"].to_numpy()
    return np.flatnonzero((group != group[i]) & (ids > ids[i]) & (within | (tile != tile[i])))


def _with_rivals(percent: int, miss_probability: float):
    """Pandas function: the rows of a pair of tiles that may be similar to one of another group."""
    pairs = PairFilter(percent / 100, miss_probability)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        group, signatures, found = rows["component"].to_numpy(), _unpacked(rows["signature"]), np.zeros(len(rows), bool)
        for i in range(len(rows)):
            others = _rivals(rows, group, i)
            similar = others[pairs.survivors(signatures[i], signatures[others])]
            found[similar] = True
            found[i] |= len(similar) > 0
        return rows[found]
    return run


def _joining_links(percent: int, miss_probability: float):
    """Pandas function: confirmed links between different groups of one pair of tiles.

    A pair whose groups an earlier link of the same task joined is skipped.
    """
    pairs = PairFilter(percent / 100, miss_probability)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, group = rows["doc_id"].to_numpy(), rows["component"].to_numpy().copy()
        signatures, sets, links = _unpacked(rows["signature"]), rows["shingles"].to_numpy(), []
        for i in range(len(ids)):
            others = _rivals(rows, group, i)
            for j in others[pairs.survivors(signatures[i], signatures[others])].tolist():
                if group[j] != group[i]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if shared * 100 >= (len(sets[i]) + len(sets[j]) - shared) * percent:
                        links.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"])
    return run


def _confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int,
               miss_probability: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets overlap enough."""
    def side(table: DataFrame, value: str, name: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(name), F.col(value).alias(f"{value}_{name}"))

    survivors = (pairs.join(side(signatures, "signature", "b"), "b").join(side(signatures, "signature", "a"), "a")
                 .mapInArrow(_promising(percent / 100, miss_probability), "a long, b long"))
    full = survivors.join(side(sets, "shingles", "b"), "b").join(side(sets, "shingles", "a"), "a")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    return (full.select("a", "b", shared.alias("shared"),
                        (F.size("shingles_a") + F.size("shingles_b")).cast("long").alias("both"))
            .where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                          miss_probability: float = 1e-5) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id, kept``.

    ``documents`` has a unique ``doc_id`` (long) and ``text``; other columns
    are ignored.  Words are runs of non-white-space, with A-Z lower-cased.
    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    least ``percent`` overlap and ``kept`` marks that document.  A text
    without words, or null, has no shingles and stands alone; a text shorter
    than a shingle has one.  No documents give no rows.
    """
    work = Workspace(documents.sparkSession, "near_dedup")
    summaries = work.store(documents.select("doc_id", "text").mapInArrow(
        _summaries(shingle_words), "doc_id long, n_shingles long, digest_a long, digest_b long, "
                                   "signature binary, bands array<long>"))
    same_set = ["digest_a", "digest_b", "n_shingles"]
    with_words = summaries.where("n_shingles > 0")
    classes = work.store(with_words.groupBy(*same_set).agg(F.min("doc_id").alias("representative")))
    signatures = work.store(with_words.join(classes.select(F.col("representative").alias("doc_id")), "doc_id")
                            .select("doc_id", "signature", "bands"))

    buckets = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    met = work.store(buckets.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.count(F.lit(1)).alias("members"))
                     .where("members > 1"))
    members = work.store(buckets.join(met, "bucket"))
    candidates = members.select("doc_id").distinct()
    # The join is a shuffle at every size: between two Python steps of one stage, each task would hold two Python workers.
    sets = work.store(texts_of(documents, candidates).join(candidates.hint("merge"), "doc_id", "left_semi")
                      .mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"))

    stars = members.where("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = work.store(_confirmed(stars, signatures, sets, percent, miss_probability))
    groups = link_components(links, work.store)

    more = work.store(_links_between_groups(members, groups, signatures, sets, percent, miss_probability, work))
    groups = link_components(links.unionByName(more), work.store)

    own = F.col("doc_id")
    named = classes.join(groups.withColumnRenamed("node", "representative"), "representative", "left").select(
        *same_set, F.coalesce("component", "representative").alias("component_id"))
    found = summaries.select("doc_id", *same_set).join(work.store(named), same_set, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", own).alias("component_id"),
                        (F.coalesce("component_id", own) == own).alias("kept"))


def _links_between_groups(members: DataFrame, groups: DataFrame, signatures: DataFrame, sets: DataFrame,
                          percent: int, miss_probability: float, work: Workspace) -> DataFrame:
    """Links ``(a, b)`` that join groups whose documents met in a bucket.

    Buckets with the same documents count once.  A bucket's documents are
    dealt over tiles of about ``TILE`` rows and each pair of tiles meets under
    a key of its own, so no task holds a bucket; a task returns fewer links
    than it has documents.  Tiles first meet with signatures alone, and only
    documents with a likely partner in another group bring their full sets.
    """
    grouped = work.store(members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                         .withColumn("component", F.coalesce("component", "doc_id")))
    split = (grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("content"))
             .where("low <> high").groupBy("content").agg(F.min("bucket").alias("bucket")).select("bucket"))
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    dealt = (grouped.join(work.store(split), "bucket").join(signatures.select("doc_id", "signature"), "doc_id")
             .withColumn("tile", F.pmod(F.xxhash64("doc_id"), tiles).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .select("bucket", F.least("tile", "other").alias("low_tile"), F.greatest("tile", "other").alias("high_tile"),
                     "tile", "doc_id", "component", "signature"))
    meeting = ["bucket", "low_tile", "high_tile"]
    likely = work.store(dealt.groupBy(*meeting).applyInPandas(_with_rivals(percent, miss_probability), dealt.schema))
    return (likely.join(sets, "doc_id").groupBy(*meeting)
            .applyInPandas(_joining_links(percent, miss_probability), "a long, b long"))


def near_duplicate_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicate_groups(read_corpus(spark, source_dir, "documents"), shingle_words=4)
