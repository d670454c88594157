"""Byte-level BPE encoding and decoding with a rank queue.

Pairs of neighbouring tokens wait in buckets, one for each merge rank. A bitmap
in two levels marks the ranks that have a bucket, so the next merge is two
find-first-set steps away however much text there is. Merged tokens leave a
linked list of positions, and entries that a merge has outdated are skipped
when their turn comes. The new words of many texts merge in one list, each in
its own order of ranks, so a bucket has work for more than one of them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.pieces import JoinedPieces
from skyledger.llm.shingles import blocks
from skyledger.sources.tables import read_table

#: How texts are split before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """A vocabulary of byte strings with merge ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.size = max(ranks.values(), default=0) + 1
        self.single = np.array([ranks.get(bytes([i]), self.size) for i in range(256)], np.int64)
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([tokens.get(i) for i in range(self.size)], pa.large_binary())
        self.numbers = pa.array([f"{i}," for i in range(self.size)], pa.large_string())
        # Every way to make a token of two others.
        made = [
            (ranks[left] * self.size + ranks[right], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := token[:i]) in ranks and (right := token[i:]) in ranks
        ]
        self.pairs, self.merged = np.array(sorted(made) + [(1 << 62, self.size)], np.int64).T
        every = np.arange(256)
        self.bytes = self._rank(self.single[np.repeat(every, 256)], self.single[np.tile(every, 256)]).astype(np.int32)
        # Tokens that can go on to merge by a lower rank than their own.
        sides = np.stack([self.pairs[:-1] // self.size, self.pairs[:-1] % self.size])
        self.restless = set(sides[sides > self.merged[:-1]].tolist())

    @classmethod
    def load(cls, path: str, pattern: str = PATTERN) -> "BytePairs":
        """Read a file of lines with a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(self.merge(self.pattern.findall(text))), np.int32).tolist()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank by which two neighbours merge, or ``size`` if they don't."""
        pair = np.where((left < self.size) & (right < self.size), left.astype(np.int64) * self.size + right, -1)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], self.size)

    def merge(self, words: Sequence[str]) -> list[bytes]:
        """The ids of each pre-token, as 32-bit numbers.

        All pre-tokens lie behind each other in one linked list and merge
        together; those that have a pair of the lowest rank merge it now."""
        coded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        ends = np.cumsum(sizes + 1)  # a gap after each pre-token, which merges with nothing
        data = np.frombuffer(b"\0".join([*coded, b""]), np.uint8)
        token = self.single.astype(np.int32)[data]
        token[ends - 1] = self.size
        word = np.repeat(np.arange(len(coded), dtype=np.int32), sizes + 1)
        following, previous = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data) - 1, dtype=np.int32)
        rank = np.full(len(data), self.size, np.int32)
        rank[:-1] = self.bytes[data[:-1].astype(np.uint16) << 8 | data[1:]]
        rank[ends - 1] = rank[ends[sizes > 0] - 2] = self.size
        alive = token < self.size

        order = np.flatnonzero(rank < self.size).astype(np.int32)
        order = order[np.argsort(rank[order], kind="stable")]
        found, starts = np.unique(rank[order], return_index=True)
        # Pairs of the beginning stay in one array; buckets have those that merges make.
        first_pairs = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))
        buckets: dict[int, list[int]] = {}
        marks: dict[int, int] = {}
        for r in first_pairs:
            marks[r >> 8] = marks.get(r >> 8, 0) | 1 << (r & 255)
        summary = sum(1 << high for high in marks)
        while summary:
            high = (summary & -summary).bit_length() - 1
            mark = marks[high]
            low = (mark & -mark).bit_length() - 1
            lowest = high << 8 | low
            start, end = first_pairs.pop(lowest, (0, 0))
            at = order[start:end]
            if lowest in buckets:
                at = np.unique(np.concatenate([at, np.array(buckets.pop(lowest), np.int32)]))
            at = at[rank[at] == lowest]  # others are outdated by an earlier merge
            left: list[int] = []
            if len(at) > 1 and lowest in self.restless:
                _, first = np.unique(word[at], return_index=True)
                left = np.delete(at, first).tolist()
                at = at[first]
            elif len(at) > 1:  # of overlapping pairs, every other one merges, from left to right
                chained = np.concatenate([[False], following[at[:-1]] == at[1:]])
                if chained.any():
                    place = np.arange(len(at))
                    at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if left:
                buckets[lowest] = left
            else:
                marks[high] = mark = mark & (mark - 1)
                if not mark:
                    summary &= summary - 1
            if not len(at):
                continue
            gone = following[at]
            after = following[gone]
            token[at], following[at], previous[after] = lowest, after, at
            alive[gone], rank[gone] = False, self.size
            before = previous[at]
            before = before[before >= 0]
            changed = np.concatenate([at, before])
            new = self._rank(token[changed], token[following[changed]])
            rank[changed] = new
            some = new < self.size
            for r, i in zip(new[some].tolist(), changed[some].tolist()):
                if r in buckets:
                    buckets[r].append(i)
                else:
                    buckets[r] = [i]
                    marks[r >> 8] = marks.get(r >> 8, 0) | 1 << (r & 255)
                    summary |= 1 << (r >> 8)
        ids = token[alive].astype(np.int32).tobytes()
        cuts = (4 * np.cumsum(np.bincount(word[alive], minlength=len(coded)))).tolist()
        return [ids[start:end] for start, end in zip([0, *cuts], cuts)]


def merged_parts(pairs: BytePairs, limit: int = 250_000) -> JoinedPieces:
    """A table of the ids of parts of texts. New parts of all texts given to it
    at once are merged together."""

    def compute(parts: Sequence[str]) -> list[bytes]:
        place: dict[str, int] = {}
        found = [[place.setdefault(word, len(place)) for word in pairs.pattern.findall(part)] for part in parts]
        ids = pairs.merge(list(place))
        return [b"".join([ids[i] for i in row]) for row in found]

    return JoinedPieces(compute, limit, lines=pairs.pattern.pattern == PATTERN)


@lru_cache(maxsize=1)
def _vocabulary(path: str, pattern: str) -> BytePairs:
    """Kept by a Python worker from task to task."""
    return BytePairs.load(path, pattern)


def _joined(values: pa.Array, ids: np.ndarray, cuts: np.ndarray) -> list[memoryview]:
    """For ids cut into texts: the ``values`` of each text's ids, joined."""
    taken = values.take(pa.array(ids))
    at = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset : taken.offset + len(taken) + 1][cuts].tolist()
    data = memoryview(taken.buffers()[2] or b"")
    return [data[start:end] for start, end in zip(at, at[1:])]


def ship(spark: SparkSession, path: str) -> str:
    """Hand a small model file to every executor; return the name it has there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


RESULTS = {"ids": "array<int>", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}


def encode_texts(documents: DataFrame, ranks_path: str, pattern: str = PATTERN, results: Sequence[str] = ("ids",)) -> DataFrame:
    """(doc_id, then ``results``) of every document: its token ids, their
    number, a digest of the ids (in decimal, joined by commas) and one of the
    bytes that they decode to.

    Whole texts are encoded, as ordinary text without special tokens. A null
    or empty text has no ids. Rows are kept as they are, repeated ones and
    null doc_ids included; columns other than doc_id and text are ignored.
    """
    name = ship(documents.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(SparkFiles.get(name), pattern)
        merged = merged_parts(pairs)
        digest = lambda parts: pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string())
        make = {
            "ids": lambda ids, cuts: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids)),
            "n_tokens": lambda ids, cuts: pa.array(np.diff(cuts)),
            "ids_sha256": lambda ids, cuts: digest(part[:-1] for part in _joined(pairs.numbers, ids, cuts)),
            "decoded_sha256": lambda ids, cuts: digest(_joined(pairs.tokens, ids, cuts)),
        }
        for batch in batches:
            for start, end in blocks(batch.column("text"), 2 << 20):
                part = batch.slice(start, end - start)
                coded = merged.encode(part.column("text").to_pylist())
                cuts = np.cumsum([0, *map(len, coded)]) // 4
                ids = np.frombuffer(b"".join(coded), np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(make[x](ids, cuts) for x in results)], ["doc_id", *results])

    schema = ", ".join(["doc_id long", *(f"{x} {RESULTS[x]}" for x in results)])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for."""
    name = ship(encoded.sparkSession, ranks_path)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, decoded binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(SparkFiles.get(name), pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column("ids")
                cuts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
                texts = pa.array([bytes(x) for x in _joined(pairs.tokens, ids.flatten().to_numpy(), cuts)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids (joined by
    commas) and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return encode_texts(read_table(spark, folder, "documents"), path, results=("n_tokens", "ids_sha256", "decoded_sha256"))
