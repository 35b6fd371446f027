"""Ranked lexical search: MaxScore with bounds for pairs of terms.

The index is split by documents.  A shard holds, for each term that a query
uses, the documents with it and their impacts, and its greatest impact.  For
pairs of terms that stand together in queries it also stores the joint
maximum: the most that any one document gets from both.  That is mostly less
than the sum of the two greatest impacts, which different documents have.

A query reads its terms from the greatest bound to the smallest.  Once the
bounds of what is left, pairs counted jointly, cannot lift a new document to the
k-th best score so far, only documents already met are scored further.  Bounds
decide what is skipped, never what is returned: every result is exact.

Terms are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.hash_filter import HashFilter, hash_filter
from ledgerline.llm.tables import Workspace, read_corpus
from ledgerline.llm.text_bytes import WordHasher, lower_ascii, rows_of_words

SHARD_DOCUMENTS = 8192
QUERY_ITEMS = 256
#: Term pairs with a stored joint maximum, the ones that most queries use; others are bounded one by one.
PAIR_LISTS = 4096

_INDEX = ("documents long, words long, ids binary, lengths binary, terms array<long>, held array<long>, "
          "places binary, uses binary")
_IMPACTS = "ids binary, terms array<long>, held array<long>, places binary, impacts binary, joint binary"


@cache
def _hasher() -> WordHasher:
    """Terms are runs of ASCII letters and digits and of all characters beyond ASCII."""
    separators = np.ones(256, bool)
    separators[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
    return WordHasher(separators, lower_ascii())


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in rows_of_words(batch.column("text"), _hasher()):
            terms = np.unique(words)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(np.full(len(terms), row))),
                                              pa.array(terms.view(np.int64))], ["item_id", "term"])


def _shards(wanted: HashFilter):
    """Arrow function: one index row per block of documents, with postings ordered by term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
                part = batch.slice(start, SHARD_DOCUMENTS)
                lengths, found = np.zeros(part.num_rows, np.int64), []
                for row, words in rows_of_words(part.column("text"), _hasher()):
                    lengths[row] = len(words)
                    terms, uses = np.unique(words[wanted.may_hold(words)], return_counts=True)
                    found.append((terms, np.full(len(terms), row), uses))
                terms, places, uses = (np.concatenate(parts) for parts in zip(*found))
                order = np.argsort(terms, kind="stable")
                distinct, held = np.unique(terms, return_counts=True)
                yield pa.RecordBatch.from_pylist([{
                    "documents": int((lengths > 0).sum()), "words": int(lengths.sum()),
                    "ids": part.column("doc_id").to_numpy().tobytes(), "lengths": lengths.tobytes(),
                    "terms": distinct.view(np.int64), "held": held.astype(np.int64),
                    "places": places[order].astype(np.int32).tobytes(), "uses": uses[order].astype(np.int32).tobytes(),
                }], schema=pa.schema([("documents", pa.int64()), ("words", pa.int64()), ("ids", pa.binary()),
                                      ("lengths", pa.binary()), ("terms", pa.list_(pa.int64())),
                                      ("held", pa.list_(pa.int64())), ("places", pa.binary()), ("uses", pa.binary())]))
    return run


class Postings(NamedTuple):
    """A shard's terms in order; term i owns ``places`` and ``values`` from ``ends[i]`` to ``ends[i + 1]``."""

    terms: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def read(cls, row: dict, values: str) -> Postings:
        # The terms were sorted as unsigned numbers.
        return cls(np.asarray(row["terms"], np.int64).view(np.uint64), np.concatenate([[0], np.cumsum(row["held"], dtype=np.int64)]),
                   np.frombuffer(row["places"], np.int32), np.frombuffer(row[values], np.int32))

    def numbers(self, terms: np.ndarray) -> np.ndarray:
        """Where each term stands in the shard, -1 for absent ones."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def of(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[number], self.ends[number + 1])
        return self.places[part], self.values[part]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: batch.column(name)[row].as_py() for name in batch.schema.names}


def _with_impacts(documents: int, words: int, pairs: np.ndarray, weights: np.ndarray):
    """Arrow function: impacts (before a term's weight) instead of uses, and every pair's joint maximum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard = Postings.read(row, "uses")
            lengths = np.frombuffer(row["lengths"], np.int64)
            size = 10 + 90 * lengths * documents // max(1, words)
            uses = shard.values.astype(np.int64)
            shard = shard._replace(values=(1_000_000_000 * uses // (1000 * uses + 8 * size[shard.places])).astype(np.int32))
            joint, numbers, first = np.zeros(len(pairs), np.int64), shard.numbers(pairs.ravel()).reshape(-1, 2), np.zeros(len(lengths), np.int64)
            for i in np.flatnonzero((numbers >= 0).all(axis=1)).tolist():
                (places, values), (others, more) = shard.of(numbers[i, 0]), shard.of(numbers[i, 1])
                first[places] = weights[i, 0] * values
                both = first[others] > 0
                joint[i] = (first[others[both]] + weights[i, 1] * more[both]).max(initial=0)
                first[places] = 0
            yield pa.RecordBatch.from_pylist(
                [{**{name: row[name] for name in ("ids", "terms", "held", "places")},
                  "impacts": shard.values.tobytes(), "joint": joint.tobytes()}],
                schema=pa.schema([("ids", pa.binary()), ("terms", pa.list_(pa.int64())), ("held", pa.list_(pa.int64())),
                                  ("places", pa.binary()), ("impacts", pa.binary()), ("joint", pa.binary())]))
    return run


def best_documents(shard: Postings, documents: int, terms: np.ndarray, weights: np.ndarray,
                   joint: dict[tuple[int, int], int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents of a shard that may be among a query's ``k`` best.

    ``joint`` gives the joint maximum of pairs of the shard's term numbers.
    """
    numbers = shard.numbers(terms)
    weight = {int(n): int(w) for n, w in zip(numbers, weights) if n >= 0}
    lists = {n: shard.of(n) for n in weight}
    most = {n: weight[n] * int(lists[n][1].max()) for n in weight}
    groups, alone = [], set(weight)
    for (a, b), together in joint.items():
        if a in alone and b in alone:
            groups.append((max(most[a], most[b], together), (a, b)))
            alone -= {a, b}
    groups = sorted([*groups, *((most[n], (n,)) for n in alone)], reverse=True)
    left = sum(bound for bound, _ in groups)
    scores, least = np.zeros(documents, np.int64), 1
    for i, (bound, members) in enumerate(groups):
        if left < least:
            break
        for n in members:
            places, values = lists[n]
            scores[places] += weight[n] * values.astype(np.int64)
        left -= bound
        if documents > k:
            least = max(1, int(np.partition(scores, documents - k)[documents - k]))
    else:
        i = len(groups)
    found = np.flatnonzero((scores > 0) & (scores + left >= least))
    for n in (n for _, members in groups[i:] for n in members):
        places, values = lists[n]
        at = np.minimum(np.searchsorted(places, found), len(places) - 1)
        scores[found] += np.where(places[at] == found, weight[n] * values[at].astype(np.int64), 0)
    return found, scores[found]


def _searched(pairs: np.ndarray, k: int):
    """Arrow function: each query's best documents of one shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard, ids = Postings.read(row, "impacts"), np.frombuffer(row["ids"], np.int64)
            bounds, numbers = np.frombuffer(row["joint"], np.int64), shard.numbers(pairs.ravel()).reshape(-1, 2)
            partner = {}
            for (a, b), bound in zip(numbers.tolist(), bounds.tolist()):
                if a >= 0 and b >= 0:
                    partner.setdefault(a, {})[b] = bound
            items, documents, scores = [], [], []
            for item in row["items"]:
                terms = np.asarray(item["terms"], np.int64).view(np.uint64)
                present = set(shard.numbers(terms).tolist())
                joint = {(a, b): bound for a in present for b, bound in partner.get(a, {}).items() if b in present}
                places, found = best_documents(shard, len(ids), terms, np.asarray(item["weights"]), joint, k)
                order = np.lexsort((ids[places], -found))[:k]
                items += [item["item_id"]] * len(order)
                documents.append(ids[places[order]])
                scores.append(found[order])
            if items:
                yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(np.concatenate(documents)),
                                                  pa.array(np.concatenate(scores))], ["item_id", "doc_id", "score"])
    return run


def ranked_documents(items: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` documents that match each item's text best.

    ``items`` has ``item_id`` (long) and ``text``, ``documents`` a unique
    ``doc_id`` (long) and ``text``; other columns are ignored.  A term weighs
    more the fewer documents hold it, and counts less the more often it
    repeats and the longer the document is.  Only documents with a score above
    0 are returned, ties go to the smaller ``doc_id``.  Rows of one
    ``item_id`` count as one item.  Null and empty texts have no terms, so such
    items return nothing, as do all items if there are no documents.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "lexical_search")
    wanted = work.store(items.select(F.col("item_id").cast("long").alias("item_id"), "text")
                        .mapInArrow(_item_terms, "item_id long, term long").distinct())
    index = work.store(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                       .mapInArrow(_shards(hash_filter(wanted, F.col("term"))), _INDEX))
    count, words = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    held = (index.select(F.explode(F.arrays_zip("terms", "held")).alias("x")).groupBy(F.col("x.terms").alias("term"))
            .agg(F.sum("x.held").alias("holding")))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * count + 2) / (2 * F.col("holding") + 1))).cast("long")
    weighted = wanted.join(held, "term").groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct(rarity.alias("weight"), "term"))).alias("terms"))
    asked = work.store(weighted)

    # Frequent terms have the long lists and the loosest bounds; neighbours by weight make the pairs.
    one, two = F.col("terms")[F.col("at")], F.col("terms")[F.col("at") + 1]
    pairs = (asked.where(F.size("terms") > 1).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("terms") - 2, F.lit(2))))
             .select(one["term"].alias("a"), two["term"].alias("b"), one["weight"].alias("weight_a"), two["weight"].alias("weight_b"))
             .groupBy("a", "b", "weight_a", "weight_b").count().orderBy(F.desc("count"), "a", "b").limit(PAIR_LISTS).toPandas())
    terms, weights = pairs[["a", "b"]].to_numpy(np.int64).view(np.uint64), pairs[["weight_a", "weight_b"]].to_numpy(np.int64)
    impacts = work.store(index.mapInArrow(_with_impacts(count, words, terms, weights), _IMPACTS))

    blocks = -(-max(1, asked.count()) // QUERY_ITEMS)
    queries = (asked.select(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"), F.struct(
        "item_id", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")).alias("item"))
        .groupBy("block").agg(F.collect_list("item").alias("items")).select("items"))
    lists = impacts.crossJoin(queries).mapInArrow(_searched(terms, k), "item_id long, doc_id long, score long")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_corpus(spark, source_dir, "benchmark"), read_corpus(spark, source_dir, "documents"))
