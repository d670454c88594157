"""Hashes of word shingles, computed for many texts at once.

Words are runs of characters between ASCII white space, in lower case. A
shingle is a run of ``width`` words; a text of fewer words has one shingle of
all of them, a text without words none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD = np.ones(256, np.uint8)
_WORD[[9, 10, 11, 12, 13, 32]] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    out = np.multiply.accumulate(out)
    out.flags.writeable = False
    return out


_few_powers = lru_cache(maxsize=4)(_powers)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, not to be changed."""
    few = BLOCK_BYTES * 5 // 4
    return _few_powers(base, few)[:n] if n <= few else _powers(base, n)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes of text each (one row at
    least), so that working arrays stay small whatever the batch size."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


@dataclass
class Shingles:
    """``hashes`` of all shingles in text order; ``row`` is each one's text."""

    row: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a block of texts, each followed by a line feed."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    closed = pc.binary_join_element_wise(filled, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset : closed.offset + len(closed) + 1]
    return np.frombuffer(closed.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, kind, hash) of every run of bytes of one kind, in order.
    ``kinds`` has the kind of each byte value; kind 0 (with the line feed)
    separates runs and has none."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, kinds.dtype), np.zeros(0, np.uint64)
    kind = kinds[data]
    starts = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1])
    ends = np.append(starts[1:], len(data))
    some = kind[starts] > 0
    starts, ends = starts[some], ends[some]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(_INVERSE, len(data))[starts])
    return np.searchsorted(offsets, starts, side="right") - 1, kind[starts], hashes


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word of a block of texts, in order."""
    row, _kind, hashes = runs(*text_bytes(pc.utf8_lower(texts)), _WORD)
    return row, hashes


def shingles(texts: pa.Array, width: int = 5) -> Shingles:
    """Every shingle of a block of texts."""
    return joined_words(*words(texts), len(texts), width)


def joined_words(row: np.ndarray, word: np.ndarray, texts: int, width: int) -> Shingles:
    """Every shingle of ``texts`` texts, given the row and hash of their words.
    A run of words has the same hash whatever the width."""
    scale = powers(np.uint64(0xD1342543DE82EF95), width + 1)
    n = max(0, len(word) - width + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        joined += word[k : k + n] * scale[k + 1]
    whole = row[:n] == row[width - 1 : width - 1 + n] if n else np.zeros(0, bool)
    rows, hashes = row[:n][whole], mix(joined[whole])
    counts = np.bincount(row, minlength=texts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        first = np.searchsorted(row, short)
        extra = np.array(
            [(word[f : f + c] * scale[1 : c + 1]).sum(dtype=np.uint64) for f, c in zip(first, counts[short])], np.uint64
        )
        rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, mix(extra)])
        order = np.argsort(rows, kind="stable")
        rows, hashes = rows[order], hashes[order]
    return Shingles(rows, hashes)


def weighted(found: Shingles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, weight) of the distinct shingles of each text, ordered by
    row and hash. The weight grows with the logarithm of the count, so that
    one line repeated through a text doesn't outweigh the rest of it."""
    order = np.lexsort((found.hashes, found.row))
    row, hashes = found.row[order], found.hashes[order]
    if not len(row):
        return row, hashes, np.zeros(0)
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(row)))
    return row[first], hashes[first], 1 + np.log(count)
