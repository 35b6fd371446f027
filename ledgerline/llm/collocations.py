"""Phrases whose words belong together, found by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a cycle.  Single words are
counted from the first shard on.  A longer phrase becomes active as soon as
both of its parts, the phrase without its last and without its first word,
have turned out frequent, whatever shard the scan has come to; it is then
counted for one full cycle, so that it has seen every shard once.  Phrases of
all lengths are therefore counted side by side.

A part counts as frequent once a single shard holds its share of the
threshold.  A phrase that reaches the threshold over all shards reaches that
share in one of them at least, so none is missed.  When each part turned out
frequent is kept in a table by hash, which is larger for a larger corpus.  Parts
that share a place there can activate a phrase needlessly or early, but a phrase
is always counted for one full cycle: counts are exact.

Phrases travel as 64-bit hashes, each with the smallest id of its documents.
Counting tasks hand them on as arrays, one for each range of hashes, as most
phrases are rare and a row for each would cost more than counting it.  At the
end the documents are read once more, to name the frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.hash_filter import HashFilter, hash_filter
from ledgerline.llm.tables import Workspace, read_corpus
from ledgerline.llm.text_bytes import WordHasher, blocks, lower_ascii, mix

SHARDS = 4
LONGEST = 4
#: Hashes that a task gathers before it adds them up and hands them on.
GATHERED = 1 << 21
#: Bytes of text for each place of the table of frequent parts, and the largest such table.
PLACE_BYTES, MOST_PLACES = 64, 1 << 27
#: Bytes of a shard's text for each range of hashes that is added up at once.
RANGE_BYTES = 1 << 23
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: The top three bits of a phrase's hash hold its number of words.
_LENGTH_BITS = 61
_BREAKS = b".,;:!?\n\x0b\x0c\r"


def _separators(of: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(of)] = True
    return table


class Words(NamedTuple):
    """Consecutive words; the first ``carried`` of them were part of the stretch before."""

    rows: np.ndarray
    hashes: np.ndarray
    #: Whether a text or a piece of it starts with the word.
    begins: np.ndarray
    carried: int
    starts: np.ndarray
    stops: np.ndarray
    data: np.ndarray

    def text(self, first: int, length: int) -> str:
        """A phrase in lower case, its words joined by spaces."""
        bounds = zip(self.starts[first:first + length].tolist(), self.stops[first:first + length].tolist())
        return b" ".join(self.data[start:stop].tobytes() for start, stop in bounds).lower().decode()


_SEPARATORS = _separators(b" \t" + _BREAKS)


@cache
def _hasher() -> WordHasher:
    return WordHasher(_SEPARATORS, lower_ascii())


def words_of(column: pa.Array) -> Iterator[Words]:
    """The words of a text column in stretches of bounded size.

    Where a long text is spread over stretches, each repeats the last
    ``LONGEST - 1`` words before it, so phrases across the cut are found.
    """
    breaks = _separators(_BREAKS)
    held, held_row = None, -1
    for block in blocks(column, _SEPARATORS):
        before = len(held) if held is not None and block.rows[0] == held_row else 0
        if before:
            block = block._replace(data=np.concatenate([held, block.data]), bounds=np.array([0, before + block.bounds[1]]))
        data, row_starts = block.data, block.bounds[:-1]
        row_starts = row_starts[row_starts < len(data)]
        hashes, counts = _hasher().words(block)
        inside = ~_SEPARATORS[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        first[row_starts] = inside[row_starts]
        last[:-1] &= ~inside[1:]
        last[row_starts - 1] = inside[row_starts - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        rows = np.repeat(block.rows, counts)
        passed = np.cumsum(breaks[data])[starts]
        begins = np.ones(len(starts), bool)
        begins[1:] = (passed[1:] != passed[:-1]) | (rows[1:] != rows[:-1])
        carried = int(np.searchsorted(starts, before))
        yield Words(rows, hashes, begins, carried, starts, stops, data)
        own = starts[rows == block.rows[-1]][-(LONGEST - 1):]
        held, held_row = (data[own[0]:] if len(own) else None), block.rows[-1]


def phrase_hashes(words: Words, languages: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length, the hash of the phrase that starts at each word, and which positions have such a phrase."""
    within, length_bits = np.ones(len(words.hashes), bool), np.uint64(_LENGTH_BITS)
    hashes = mix(words.hashes ^ languages[words.rows])
    for length in range(1, LONGEST + 1):
        if length > 1:
            hashes = mix(hashes[:-1] * _BASE + words.hashes[length - 1:])
            within = within[:-1] & ~words.begins[length - 1:]
        if not len(hashes):
            return
        yield length, (hashes >> np.uint64(3)) | (np.uint64(length) << length_bits), within


def _language_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("language").to_numpy().view(np.uint64)


def _place(hashes: np.ndarray, places: int) -> np.ndarray:
    return (hashes & np.uint64(places - 1)).astype(np.int64)


_COUNTS = {"phrases": np.uint64, "uses": np.int64, "documents": np.int64}
_RANGES = "range int, phrases binary, uses binary, documents binary"


def _added_up(phrases: np.ndarray, uses: np.ndarray, documents: np.ndarray) -> list[np.ndarray]:
    """Each phrase once, in order, with its uses and its smallest document."""
    order = np.argsort(phrases)
    phrases = phrases[order]
    first = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1]]))
    return [phrases[first], np.add.reduceat(uses[order], first), np.minimum.reduceat(documents[order], first)]


def _in_ranges(counts: list[np.ndarray], range_bits: int) -> pa.RecordBatch:
    """A row for each length and range of hashes, with the arrays of its counts."""
    ranges = (counts[0] >> np.uint64(_LENGTH_BITS - range_bits)).astype(np.int32)
    first = np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1]]))
    bounds = pa.py_buffer((np.append(first, len(ranges)) * 8).astype(np.int32))
    arrays = [pa.Array.from_buffers(pa.binary(), len(first), [None, bounds, pa.py_buffer(np.ascontiguousarray(x))]) for x in counts]
    return pa.RecordBatch.from_arrays([pa.array(ranges[first]), *arrays], ["range", *_COUNTS])


def _from_ranges(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in _COUNTS.items()]


def _counted(step: int, active_from, range_bits: int):
    """Arrow function: occurrences of the phrases that are active while shard number ``step`` is scanned.

    ``active_from`` holds, per place, the first step that can use a part
    found frequent, 0 for none.  The words of a language are counted as its
    phrase without words.
    """
    def added_up(gathered: list) -> pa.RecordBatch:
        return _in_ranges(_added_up(*(np.concatenate(part) for part in zip(*gathered))), range_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, gathered, size = active_from.value, [], 0
        for batch in batches:
            languages, documents = _language_hashes(batch), batch.column("document").to_numpy()
            for words in words_of(batch.column("text")):
                since_parts, documents_of = None, documents[words.rows]
                for length, hashes, within in phrase_hashes(words, languages):
                    counts = within.copy()
                    counts[:max(0, words.carried - length + 1)] = False
                    if length == 1:
                        counts &= step < SHARDS
                        if step < SHARDS:
                            rows, uses = np.unique(words.rows[words.carried:], return_counts=True)
                            gathered.append((mix(languages[rows]) >> np.uint64(3), uses, documents[rows]))
                    else:
                        since = np.where((since_parts[:-1] > 0) & (since_parts[1:] > 0),
                                         np.maximum(since_parts[:-1], since_parts[1:]), 0)
                        counts &= (since > 0) & (step < since.astype(np.int64) + SHARDS)
                    found = hashes[counts]
                    if len(found):
                        found = [found, np.ones(len(found), np.int64), documents_of[:len(hashes)][counts]]
                        # Words repeat so often that adding them up here saves sorting them all at once.
                        gathered.append(_added_up(*found) if length == 1 else found)
                        size += len(gathered[-1][0])
                    if length < LONGEST:
                        since_parts = ready[_place(hashes, len(ready))]
                if size > GATHERED:
                    yield added_up(gathered)
                    gathered, size = [], 0
        if size:
            yield added_up(gathered)
    return run


def _range_total(rows: pa.Table) -> pa.Table:
    """The counts of one range, each phrase once."""
    arrays = [pa.array([x.tobytes()], pa.binary()) for x in _added_up(*_from_ranges(rows))]
    return pa.Table.from_arrays([rows.column("range").slice(0, 1).combine_chunks(), *arrays], ["range", *_COUNTS])


def _frequent(share: int, longest: int):
    """Arrow function: the phrases of up to ``longest`` words with ``share`` uses in a shard, and totals of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases, uses, _ = _from_ranges(batch)
            length = phrases >> np.uint64(_LENGTH_BITS)
            phrases = phrases[((uses >= share) | (length == 0)) & (length <= longest)]
            yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64))], ["phrase"])
    return run


def _kept(found):
    """Arrow function: a row for each count, without phrases that were frequent in no shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases, uses, documents = _from_ranges(batch)
            kept = found.value.may_hold(phrases)
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (phrases.view(np.int64), uses, documents)],
                                             ["phrase", "uses", "document"])
    return run


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the words of the phrases that are to be named from each document."""
    for batch in batches:
        languages, names = _language_hashes(batch), batch.column("lang")
        wanted = np.unique(batch.column("phrases").flatten().to_numpy().view(np.uint64))
        missing = np.ones(len(wanted), bool)
        found, rows, texts = [], [], []

        def name(hashes: np.ndarray, words: Words, length: int) -> None:
            place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            at = np.flatnonzero((wanted[place] == hashes) & missing[place])
            own, first = np.unique(place[at], return_index=True)
            missing[own] = False
            found.append(wanted[own])
            rows.extend(words.rows[at[first]].tolist())
            texts.extend(words.text(i, length) for i in at[first].tolist())

        for words in words_of(batch.column("text")):
            name(mix(languages[words.rows]) >> np.uint64(3), words, 0)
            for length, hashes, within in phrase_hashes(words, languages):
                name(np.where(within, hashes, np.uint64(0)), words, length)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), names.take(pa.array(rows)), pa.array(texts, pa.string())],
                ["phrase", "lang", "words"])


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """``lang, words, length, uses`` of every phrase with at least ``least`` occurrences.

    A language's total of words stands in a row of length 0.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "collocations")
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.where(F.length("text") > 0).select(
        lang.alias("lang"), F.xxhash64(lang).alias("language"), "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("document"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).alias("shard"))
    shards = work.store(texts, "shard")

    size = shards.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    places = min(MOST_PLACES, 1 << max(20, (size // PLACE_BYTES).bit_length()))
    range_bits = max(4, (size // SHARDS // RANGE_BYTES).bit_length())

    def frequent(counts: DataFrame, longest: int) -> HashFilter:
        return hash_filter(counts.mapInArrow(_frequent(-(-least // SHARDS), longest), "phrase long"), F.col("phrase"), places)

    active_from, counts, step, last = np.zeros(places, np.uint8), [], 0, 0
    while step < last + SHARDS:
        shard = shards.where(F.col("shard") == step % SHARDS).select("language", "text", "document")
        sent = spark.sparkContext.broadcast(active_from)
        found = work.store(shard.mapInArrow(_counted(step, sent, range_bits), _RANGES).groupBy("range").applyInArrow(_range_total, _RANGES))
        sent.unpersist()
        counts.append(found)
        fresh = (np.unpackbits(frequent(found, LONGEST - 1).bits, bitorder="little") > 0) & (active_from == 0)
        step += 1
        active_from[fresh] = step
        last = step if fresh.any() else last

    every = counts[0]
    for found in counts[1:]:
        every = every.unionByName(found)
    known = spark.sparkContext.broadcast(frequent(every, LONGEST))
    totals = work.store(every.mapInArrow(_kept(known), "phrase long, uses long, document long")
                        .groupBy("phrase").agg(F.sum("uses").alias("uses"), F.min("document").alias("document"))
                        .withColumn("length", F.shiftrightunsigned("phrase", _LENGTH_BITS).cast("int"))
                        .where((F.col("uses") >= least) | (F.col("length") == 0)))
    phrases = totals.groupBy("document").agg(F.collect_list("phrase").alias("phrases"))
    names = (shards.select("document", "language", "lang", "text").join(phrases, "document")
             .select("language", "lang", "text", "phrases").mapInArrow(_named, "phrase long, lang string, words string")
             .groupBy("phrase").agg(F.min("lang").alias("lang"), F.min("words").alias("words")))
    return work.store(totals.join(names, "phrase").select("lang", "words", "length", "uses"))


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(documents: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` tightest phrases of two to four words per language.

    Columns: ``lang, rank, phrase, a, l, r, n, score``, numbers as longs.
    ``a`` counts the phrase, ``l`` and ``r`` its two parts at its weakest cut
    (the first one of equals) and ``n`` the words of the language.  The score is
    ``floor(2000000 a / (l + r))``: a million means that the parts never occur
    apart.  A phrase that stands inside a longer one in 80% of its uses or more
    gives way to it.

    ``documents`` has a unique ``doc_id``, ``text`` and ``lang`` (null reads
    as ``und``); other columns are ignored.  Phrases do not cross punctuation or
    line ends.  Null and empty texts have no phrases; without documents no row is
    returned.
    """
    counts = phrase_counts(documents, least)
    phrases = counts.where("length >= 2").select("lang", F.col("words").alias("phrase"), "length", F.col("uses").alias("a"))

    def uses_of(part: str, name: str) -> DataFrame:
        return counts.where("length > 0").select("lang", F.col("words").alias(part), F.col("uses").alias(name))

    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("first", _part(1, F.col("cut"))).withColumn("rest", _part(F.col("cut") + 1, F.col("length")))
            .join(uses_of("first", "l"), ["lang", "first"]).join(uses_of("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("(2000000BD * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")))
    weakest = (cuts.groupBy("lang", "phrase", "length", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = (phrases.where("length > 2")
             .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
             .groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("within")))
    apart = F.col("within").isNull() | F.expr("100BD * within < 80BD * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("length = 0").select("lang", F.col("uses").alias("n"))
    ranked = (weakest.join(inner, ["lang", "phrase"], "left").where(apart)
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 tightest phrases of each language, of those with 30 occurrences or more."""
    return collocations(read_corpus(spark, source_dir, "documents"))
