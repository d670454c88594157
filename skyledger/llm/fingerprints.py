"""Fingerprints of texts from prefix polynomial hashes.

The hash of a text's first i characters is a polynomial in a fixed base. With
the hashes of all prefixes at hand, the hash of any span is one subtraction,
so two spans are compared without reading them, and the longest stretch that
two texts share from given places on is found by binary search. Two prime
moduli together leave a chance of about one in 2**61 that different spans
look the same.

A fingerprint is the hash of the whole text followed by a sketch of its spans:
fixed-length spans fall into bins by their hash, and each bin keeps one byte of
its smallest. Spans start at words and, where a run of characters without white
space is longer than a span, at every character of it, so that they cover all of
a text in any script. Comparing sketches estimates the share of
spans that two texts have in common, wherever in the texts they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.shingles import mix

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (911382323, 972663749)
SPAN = 24
BINS = 128


class Powers:
    """Powers of the bases and their inverses, as many as were needed yet."""

    def __init__(self):
        self.tables = [np.ones((2, 1), np.uint64) for _ in PRIMES]

    def up_to(self, n: int) -> list[np.ndarray]:
        while self.tables[0].shape[1] < n:
            for k, (prime, base) in enumerate(zip(PRIMES, BASES)):
                have = self.tables[k]
                step = np.array([[pow(base, have.shape[1], prime)], [pow(base, -have.shape[1], prime)]], np.uint64)
                self.tables[k] = np.concatenate([have, have * step % np.uint64(prime)], axis=1)
        return self.tables


class PrefixHashes:
    """Hashes of every prefix of a text, by each modulus."""

    def __init__(self, text: str, powers: Powers):
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.powers = powers.up_to(len(self.codes) + 1)
        self.sums = [
            np.concatenate([[np.uint64(0)], np.cumsum(self.codes * power[0, : len(self.codes)] % np.uint64(prime))])
            for prime, power in zip(PRIMES, self.powers)
        ]

    def __len__(self) -> int:
        return len(self.codes)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans from ``starts`` to ``ends``, wherever they lie."""
        parts = [
            (sums[ends] - sums[starts]) % np.uint64(prime) * power[1, starts] % np.uint64(prime)
            for prime, power, sums in zip(PRIMES, self.powers, self.sums)
        ]
        return parts[0] << np.uint64(31) | parts[1]

    def span(self, start: int, end: int) -> int:
        return int(self.spans(np.array([start]), np.array([end]))[0])


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters ``a`` from i on and ``b`` from j on have in common."""
    low, high = 0, min(len(a) - i, len(b) - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def span_starts(blank: np.ndarray) -> np.ndarray:
    """Where the sketched spans of a text start, given which of its characters
    are white space."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
    first, end = edges[::2], edges[1::2]
    count = np.maximum(end - first - SPAN, 0) + 1
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def fingerprint(hashes: PrefixHashes) -> str:
    """16 hex digits for the whole text and its length, then two for each bin
    (00: no span fell into it). Equal texts have equal fingerprints."""
    bins = np.zeros(BINS, np.uint8)
    n = len(hashes)
    if n:
        starts = span_starts(hashes.codes <= 33)
        starts = starts if len(starts) else np.zeros(1, np.int64)
        found = np.sort(mix(hashes.spans(starts, np.minimum(starts + SPAN, n))))
        bin_of, first = np.unique(found // np.uint64(2**64 // BINS), return_index=True)
        bins[bin_of.astype(np.int64)] = 1 + mix(found[first]) % np.uint64(255)
    whole = int(mix(np.array([hashes.span(0, n)], np.uint64) ^ mix(np.array([n], np.uint64)))[0])
    return f"{whole:016x}{bins.tobytes().hex()}"


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """For each pair of fingerprints, the estimated share of spans that their
    texts have in common, from 0 to 1; 1 for equal texts."""
    left, right = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, 8 + BINS) for x in (a, b))
    used = ((left[:, 8:] > 0) | (right[:, 8:] > 0)).sum(axis=1)
    same = ((left[:, 8:] == right[:, 8:]) & (left[:, 8:] > 0)).sum(axis=1)
    shared = 2 * same / np.maximum(used + same, 1)
    return np.where((left[:, :8] == right[:, :8]).all(axis=1), 1.0, shared)


def compare_versions(texts: DataFrame) -> DataFrame:
    """Add fingerprints of ``text`` and ``edited_text`` to every row, in place
    of the texts: fingerprint, edited_fingerprint, near_edited (their
    likeness), n_chars, and common_start, the number of characters up to the
    first difference. Null texts count as empty. All other columns are kept,
    but for those that have the name of an added one.
    """
    added = {"n_chars": "long", "fingerprint": "string", "edited_fingerprint": "string", "near_edited": "double", "common_start": "long"}
    kept = [f for f in texts.schema if f.name not in ("text", "edited_text", *added)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            rows = []
            for text, edited in zip(batch.column("text"), batch.column("edited_text")):
                old, new = PrefixHashes(text.as_py() or "", powers), PrefixHashes(edited.as_py() or "", powers)
                rows.append((len(old), fingerprint(old), fingerprint(new), common_extension(old, 0, new, 0)))
            if rows:
                n_chars, old, new, start = zip(*rows)
                columns = [pa.array(n_chars, pa.int64()), pa.array(old), pa.array(new), pa.array(likeness(old, new)), pa.array(start, pa.int64())]
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *columns], [*(f.name for f in kept), *added])

    return texts.mapInArrow(run, ", ".join([*filter(None, [schema]), *(f"{name} {kind}" for name, kind in added.items())]))


def compare_fingerprints(pairs: DataFrame, first: str, second: str, name: str) -> DataFrame:
    """Add the likeness of two fingerprint columns as column ``name``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pairs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = likeness(batch.column(first).to_pylist(), batch.column(second).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], [*batch.schema.names, name])

    return pairs.mapInArrow(run, f"{schema}, {name} double")
