"""Draw documents that resemble a target collection.

Runs of one and two words are hashed into buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target texts than in the
documents, and a document's weight is the mean gain of its runs. Adding
Gumbel noise to the weights and keeping the highest scores draws documents
without replacement, in proportion to the exponential of their weight.

The lowest score that is still drawn comes from a distributed selection, not a
sort of all documents: every task gives the median of its remaining scores,
and the median of those, weighted by how many scores each stands for, splits
the rest so that a fixed fraction of it drops out in each pass. Only the drawn
documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch
from skyledger.llm.shingles import blocks, text_bytes
from skyledger.sources.tables import read_table

BUCKETS = 10_000
#: Thousandths, in which gains, weights and scores are whole numbers.
SCALE = 1000
#: So many scores are few enough to order at once.
FEW = 10_000
_NO_ID = (1 << 63) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _crc_steps() -> np.ndarray:
    """Change of a CRC-32 by one byte, for each value of its lowest byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1).astype(np.uint32)
    return steps


_STEP = _crc_steps()


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear change of CRCs, given by its effect on each of their bytes."""
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


@lru_cache(maxsize=None)
def _zeros(power: int) -> np.ndarray:
    """The change of a CRC by 2**power zero bytes."""
    if power:
        half = _zeros(power - 1)
        return np.stack([_apply(half, row) for row in half])
    crc = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    return _STEP[crc & 255] ^ crc >> 8


def _followed(crc: np.ndarray, after: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRCs of joined byte strings, from those of both parts and the second's size."""
    crc = crc.copy()
    for power in range(int(sizes.max(initial=0)).bit_length()):
        those = np.flatnonzero(sizes >> power & 1)
        crc[those] = _apply(_zeros(power), crc[those])
    return crc ^ after


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a block of texts: (words of each text, text of each run of one or
    two words, CRC-32 of each run). Words are runs of letters, digits and
    characters beyond ASCII, with A-Z in lower case; a run has one space
    between its words."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _IN_WORD[data], [False]]).astype(np.int8)))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    row = np.searchsorted(offsets, starts, side="right") - 1
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    order = np.argsort(-sizes, kind="stable")
    longer = len(starts) - np.cumsum(np.bincount(sizes, minlength=1)) if len(starts) else np.zeros(0, np.int64)
    state, at = crc[order], starts[order]
    for k in range(int(sizes.max(initial=0))):
        n = longer[k]
        state[:n] = _STEP[(state[:n] ^ data[at[:n] + k]) & 255] ^ state[:n] >> 8
    crc[order] = state
    spaced = ~(_STEP[(crc ^ 32) & 255] ^ crc >> 8)  # with a space behind
    crc = ~crc
    together = np.flatnonzero(row[1:] == row[:-1])
    pairs = _followed(spaced[together], crc[together + 1], sizes[together + 1])
    return np.bincount(row, minlength=len(texts)), np.concatenate([row, row[together]]), np.concatenate([crc, pairs])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Number of word runs in each bucket over all of ``texts`` (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for start, end in blocks(batch.column("text")):
                total += np.bincount(word_runs(batch.column("text").slice(start, end - start))[2] % buckets, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n  # at most ``buckets`` rows
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket, from its counts in the documents and in the target."""
    every, wanted, n = int(documents.sum()), int(target.sum()), len(documents)
    return np.array(
        [math.floor(SCALE * math.log((t + 1) * (every + n) / ((s + 1) * (wanted + n)))) for s, t in zip(documents.tolist(), target.tolist())]
    )


def weighted_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch.column("text")):
                part = batch.slice(start, end - start)
                words, row, crc = word_runs(part.column("text"))
                features = np.bincount(row, minlength=len(part))
                gain = np.bincount(row, gains[crc % len(gains)], minlength=len(part)).astype(np.int64)
                weight = gain // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, (words, features, weight))], ["doc_id", "n_words", "n_features", "weight"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def with_scores(weighted: DataFrame, seed: int) -> DataFrame:
    """Add ``score``: the weight plus Gumbel noise that depends on ``seed`` and
    the document's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighted.withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(even))).cast("long"))


Key = tuple[int, int]


def _before(key: Key, equal: bool = False) -> Column:
    """Whether a row's key (columns ``a`` and ``b``) comes before ``key``."""
    last = F.col("b") <= key[1] if equal else F.col("b") < key[1]
    return (F.col("a") < key[0]) | ((F.col("a") == key[0]) & last)


def _middle(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The median of ``keys`` (rows of two numbers), each counted ``sizes`` times."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    total = np.cumsum(sizes[order])
    return keys[order[np.searchsorted(total, total[-1] / 2)]]


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a task: a middle key of its rows and their number."""
    found, sizes = [], []
    for batch in batches:
        if batch.num_rows:
            keys = np.stack([batch.column("a").to_numpy(), batch.column("b").to_numpy()], axis=1)
            found.append(_middle(keys, np.ones(len(keys))))
            sizes.append(len(keys))
    if found:
        a, b = _middle(np.array(found), np.array(sizes)).tolist()
        yield pa.RecordBatch.from_arrays([pa.array([a]), pa.array([b]), pa.array([sum(sizes)])], ["a", "b", "n"])


def nth_key(keys: DataFrame, n: int) -> Key:
    """The ``n``-th smallest key (a, b), counted from one, of a stored table.

    Each pass drops the keys on the wrong side of a weighted median of medians,
    an eighth of them at least. The last few keys are ordered at once."""
    rest = keys
    while True:
        medians = [tuple(x) for x in rest.mapInArrow(_medians, "a long, b long, n long").collect()]  # one row for each task
        if sum(x[2] for x in medians) <= FEW:
            return tuple(sorted(map(tuple, rest.select("a", "b").collect()))[n - 1])
        found = np.array(medians)
        pivot = tuple(_middle(found[:, :2], found[:, 2]).tolist())
        below, upto = rest.agg(F.count_if(_before(pivot)), F.count_if(_before(pivot, equal=True))).first()
        if below < n <= upto:
            return pivot
        if n <= below:
            rest = rest.where(_before(pivot))
        else:
            rest, n = rest.where(~_before(pivot, equal=True)), n - upto


def resampled(
    documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those with the highest scores, ties going to the smaller doc_id; ``rank``
    numbers them from one in that order and is null for all others. Both
    tables need ``text``, ``documents`` also doc_id; other columns are ignored.

    A null text has no words. Rows are kept as they are: rows that repeat a
    doc_id are drawn each for itself, and an id of null counts as larger than
    any. Without target texts, rare runs weigh more than frequent ones. An
    empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    with Scratch(documents.sparkSession, "target_sampling") as scratch:
        scored = with_scores(weighted_documents(documents, gains), seed)
        scored = scratch.store(scored.withColumns({"a": -F.col("score"), "b": F.coalesce("doc_id", F.lit(_NO_ID))}), "scored", keep=True)
        able = scored.where(F.col("n_words") >= least_words)
        draws = able.count() * percent // 100
        unranked = F.lit(None).cast("long").alias("rank")
        columns = ["doc_id", "n_features", "weight", "score"]
        if not draws:
            return scored.select(*columns, unranked)
        drawn = (F.col("n_words") >= least_words) & _before(nth_key(able.select("a", "b"), draws), equal=True)
        # Rows are numbered within the sorted partitions, which hold one range each.
        best = scored.where(drawn).orderBy("a", "b").select(*columns, F.monotonically_increasing_id().alias("place"))
        best = scratch.store(best, "best", keep=True)
        part = F.shiftright("place", 33)
        sizes = sorted(map(tuple, best.groupBy(part).count().collect()))  # one row for each partition
        earlier = np.cumsum([0, *(size for _, size in sizes)]).tolist()
        starts = [(number, start) for (number, _), start in zip(sizes, earlier)]
        starts = documents.sparkSession.createDataFrame(starts, "part long, earlier long")
        rank = F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
        ranked = best.withColumn("part", part.cast("long")).join(F.broadcast(starts), "part")
        # Rows that repeat the last key drawn may be one too many.
        ranked = ranked.select(*columns, F.when(rank <= draws, rank).alias("rank"))
        return scored.where(~drawn).select(*columns, unranked).unionAll(ranked)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the corpus, drawn to resemble the benchmark's texts."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
