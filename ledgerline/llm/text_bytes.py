"""Vectorised reading of UTF-8 text columns inside Arrow batches.

Operators that hash words or byte n-grams read the text bytes straight from
the Arrow buffer, so no Python string is made per row or per word.  Rows are
handed out in blocks of bounded size; a text longer than a block is cut at
word ends, so memory stays bounded for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
#: Odd multiplier of the polynomial word hash and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Bytes of consecutive rows: ``rows[i]`` owns ``data[bounds[i]:bounds[i + 1]]``."""

    rows: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets (one more than rows) and bytes of a string column; null reads as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1 + column.offset)[column.offset:]
    return bounds, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def blocks(column: pa.Array, separator: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column into blocks of about ``size`` bytes.

    ``separator[byte]`` tells which bytes end a word.  A longer text is
    spread over several blocks that each end after a separator; a single
    word longer than a block stays whole.
    """
    if not len(column):
        return
    bounds, data = text_buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        start, stop = int(bounds[first]), int(bounds[last])
        if last == first + 1 and stop - start > size:
            yield from _long_text(first, data[start:stop], separator, size)
        else:
            yield Block(np.arange(first, last), bounds[first:last + 1] - start, data[start:stop])
        first = last


def _long_text(row: int, data: np.ndarray, separator: np.ndarray, size: int) -> Iterator[Block]:
    start = 0
    while start < len(data):
        stop = min(len(data), start + size)
        while stop < len(data):
            ends = np.flatnonzero(separator[data[start:stop]])
            if len(ends):
                stop = start + int(ends[-1]) + 1
                break
            stop = min(len(data), stop + size)
        yield Block(np.array([row]), np.array([0, stop - start]), data[start:stop])
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the murmur3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_codes(separator: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """A random-looking 64-bit code per byte, 0 for separators; ``fold`` maps bytes first."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes = codes[fold] if fold is not None else codes
    return np.where(separator, np.uint64(0), codes)


class WordHasher:
    """Hashes every word of a block in a handful of array operations.

    A word is a longest run of non-separator bytes within one row.  Its hash
    is a polynomial over byte codes modulo 2^64, shifted to the word's start
    and mixed, so equal words hash alike wherever they stand.
    """

    def __init__(self, separator: np.ndarray, fold: np.ndarray | None = None):
        self.separator = separator
        self.codes = byte_codes(separator, fold)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        if len(self.powers) < length:
            size = max(length, BLOCK_BYTES + 1)
            for name, base in (("powers", _BASE), ("inverses", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the block's words in order, and how many words each row has."""
        data, bounds = block.data, block.bounds
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(block.rows), np.int64)
        self._grow(len(data))
        inside = ~self.separator[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        row_starts = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[row_starts] = inside[row_starts]
        starts = np.flatnonzero(begins)
        counts = np.diff(np.searchsorted(starts, bounds))
        if not len(starts):
            return np.zeros(0, np.uint64), counts
        values = self.codes[data]
        values *= self.powers[:len(data)]
        return mix(np.add.reduceat(values, starts) * self.inverses[starts]), counts


def white_space() -> np.ndarray:
    """Separators of plain words: space and the control characters tab to carriage return."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def lower_ascii() -> np.ndarray:
    """Maps A-Z to a-z and leaves every other byte."""
    table = np.arange(256)
    table[65:91] += 32
    return table


def rows_of_words(column: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray]]:
    """Every row's number and its word hashes in order; a long text's blocks are joined."""
    held_row, held = -1, []
    for block in blocks(column, hasher.separator):
        hashes, counts = hasher.words(block)
        ends = np.cumsum(counts)
        for row, start, end in zip(block.rows.tolist(), (ends - counts).tolist(), ends.tolist()):
            if row != held_row:
                if held:
                    yield held_row, held[0] if len(held) == 1 else np.concatenate(held)
                held_row, held = row, []
            held.append(hashes[start:end])
    if held:
        yield held_row, held[0] if len(held) == 1 else np.concatenate(held)
