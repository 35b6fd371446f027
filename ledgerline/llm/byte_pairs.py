"""Byte-pair encoding and decoding with a byte-level vocabulary file.

Texts are cut into words by the usual byte-level pattern and each new word
is merged once; a bounded cache keeps the ids of words met before.  The merge
works on arrays of many words at a time: every word holds its part
boundaries and the ranks of its adjacent parts in contiguous cells; the pair
of least rank is found by a scan, one boundary is deleted and the two
neighbouring ranks are looked up anew, until no known pair is left.  Words of
over 64 bytes use a heap instead, so a text without spaces takes no quadratic
time.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_corpus

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SHORT_WORD = 64
CACHED_WORDS = 250_000
ROWS_AT_ONCE = 250
_NONE = np.int32(2 ** 31 - 1)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = iter(range(256, 512))
    return [chr(byte if byte in plain else next(moved)) for byte in range(256)]


class BytePairCodec:
    """Encodes texts to token ids and back, as the vocabulary file's own library does."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids, pairs = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in pairs]
        characters = byte_characters()
        self.byte_ids = np.array([ids[c] for c in characters], np.int32)
        keys = np.array([(ids[a] << 32) + ids[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.ranks = dict(zip(keys.tolist(), range(len(pairs))))
        back = {c: byte for byte, c in enumerate(characters)}
        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.token_bytes = {i: bytes(back[c] for c in token) for token, i in ids.items() if token not in specials}
        self.token_bytes.update((i, token.encode()) for token, i in specials.items())
        self.specials = {token: np.uint32(i).tobytes() for token, i in specials.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")") \
            if specials else None
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian unsigned 32-bit integers."""
        split = [self._words(text) for text in texts]
        new = list({word for words in split for word in words if word not in self.cache})
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache = {}
            new = list({word for words in split for word in words})
        self.cache.update(zip(new, self._merge_all([word.encode() for word in new])))
        self.cache.update(self.specials)
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _words(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return WORDS.findall(text)
        return [word for k, part in enumerate(self.special.split(text))
                for word in ([part] if k % 2 else WORDS.findall(part))]

    def _merge_all(self, words: list[bytes]) -> list[bytes]:
        found: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        low = 0
        for width in (4, 8, 12, 16, 24, 32, 48, SHORT_WORD):
            chosen = np.flatnonzero((lengths > low) & (lengths <= width))
            for start in range(0, len(chosen), 20_000):
                self._merge_short([words[i] for i in chosen[start:start + 20_000]], chosen[start:start + 20_000],
                                  width, found)
            low = width
        for i in np.flatnonzero(lengths > SHORT_WORD).tolist():
            found[i] = self._merge_long(words[i])
        return found

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], _NONE)

    def _merge_short(self, words: list[bytes], places: np.ndarray, width: int, found: list[bytes]) -> None:
        """Merge words of at most ``width`` bytes side by side, one merge per word and turn.

        ``parts`` has two cells of -1 behind the longest word, so every part
        and every pair has a right neighbour.
        """
        raw = np.frombuffer(b"".join(word.ljust(width + 2, b"\0") for word in words), np.uint8).reshape(-1, width + 2)
        size = np.fromiter(map(len, words), np.int64, len(words))
        parts = np.where(np.arange(width + 2) < size[:, None], self.byte_ids[raw], np.int32(-1))
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        columns = np.arange(width + 2)
        while len(places):
            at = ranks.argmin(axis=1)
            least = np.take_along_axis(ranks, at[:, None], 1)[:, 0]
            done = least == _NONE
            if done.any():
                for place, row, n in zip(places[done].tolist(), parts[done].astype("<u4"), size[done].tolist()):
                    found[place] = row[:n].tobytes()
                places, parts, ranks, size, at, least = (x[~done] for x in (places, parts, ranks, size, at, least))
            rows = np.arange(len(places))
            parts[rows, at] = self.merged[least]
            parts[:, :-1] = np.where(columns[:-1] > at[:, None], parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(columns[:-2] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            size -= 1
            ranks[rows, at] = self._rank(parts[rows, at], parts[rows, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[rows, left] = self._rank(parts[rows, left], parts[rows, left + 1])

    def _merge_long(self, word: bytes) -> bytes:
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                left, right = parts[i], parts[after[i]]
                rank = self.ranks.get((left << 32) + right)
                if rank is not None:
                    heapq.heappush(heap, (rank, i, left, right))

        for i in range(len(parts)):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([part for part in parts if part >= 0], "<u4").tobytes()


@lru_cache(maxsize=1)
def _codec(vocabulary: str) -> BytePairCodec:
    return BytePairCodec(vocabulary)


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a vocabulary file (some megabytes, whatever the corpus) to the executors.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, [text or "" for text in part.column("text").to_pylist()]


def encode_documents(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Per document: ``doc_id``, ``token_ids`` (packed little-endian uint32) and ``decoded`` text.

    Whole texts are encoded; null reads as empty and gives no tokens.  The
    strings of special tokens become those tokens.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for part, texts in _texts(batches):
            packed = codec.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(packed, pa.binary()), pa.array(map(codec.decode, packed), pa.string())],
                ["doc_id", "token_ids", "decoded"])
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids binary, decoded string")


def count_tokens(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Per document: ``doc_id`` and ``n_tokens``, 0 for a null or empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for part, texts in _texts(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(packed) // 4 for packed in codec.encode(texts)], pa.int64())],
                ["doc_id", "n_tokens"])
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")


def token_digests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    encoded = encode_documents(read_corpus(spark, source_dir, "documents"), load_vocabulary(spark))
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
