"""Document quality by ordinal regression on graded ratings.

Ratings are grades with an order, from 0 (toxic) over 1 (poor) to 2 (good). One
set of weights over hashed features of the text gives a document one score, and
ordered thresholds on that score give the probability of every grade: the
probability of a grade above k is the logistic function of the score minus
threshold k. From these follow the expected grade, for ranking, and the tail
probability of a good grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.shingles import blocks, mix, runs, text_bytes
from skyledger.sources.tables import read_table

TOXIC, POOR, GOOD = 0, 1, 2
BUCKETS = 1 << 22
#: At most so many rated documents are used to fit the weights.
RATED_SAMPLE = 15_000
#: Features of fewer rated documents than this get no weight.
LEAST_DOCUMENTS = 8
#: Price of a weight's size, against the mean log-likelihood of a document.
DROP = 5e-4
#: Documents whose probability of a good grade is lower are rejected.
LEAST_GOOD = 0.5

_LETTER, _SYMBOL = 1, 2
_KINDS = np.full(256, _SYMBOL, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32, *range(48, 58)]] = 0
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of the distinct features of a block of texts: its words
    in lower case, its runs of symbols, and, in steps of a tenth, the shares
    of capital letters, of symbols among words and of words that are new."""
    row, kind, hashes = runs(*text_bytes(pc.utf8_lower(texts)), _KINDS)
    n = len(texts)
    keys = np.unique(np.stack([row.astype(np.uint64), hashes % np.uint64(BUCKETS)]), axis=1) if len(row) else np.zeros((2, 0), np.uint64)
    data, offsets = text_bytes(texts)
    capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])[offsets]
    letters = np.concatenate([[0], np.cumsum(_KINDS[data] == _LETTER)])[offsets]
    tokens = np.maximum(np.bincount(row, minlength=n), 1)
    shares = (
        np.diff(capitals) / np.maximum(np.diff(letters), 1),
        np.bincount(row[kind == _SYMBOL], minlength=n) / tokens,
        np.bincount(keys[0].astype(np.int64), minlength=n) / tokens,
    )
    shapes = [mix(np.minimum(share * 10, 9).astype(np.uint64) + np.uint64(100 * k + 100)) % np.uint64(BUCKETS) for k, share in enumerate(shares)]
    rows = np.concatenate([keys[0].astype(np.int64), *[np.arange(n)] * len(shapes)])
    return rows, np.concatenate([keys[1], *shapes]).astype(np.int64)


@dataclass
class OrdinalModel:
    """Weights of the buckets that have one, the ordered thresholds, and the
    number of ratings that they come from."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    ratings: int

    @classmethod
    def fit(cls, row: np.ndarray, bucket: np.ndarray, grades: np.ndarray, steps: int = 300, drop: float = DROP, shrink: float = 1e-5) -> "OrdinalModel":
        """Fit by gradient steps (Adam) on the mean log-likelihood of the
        grades. Weights pay for their size, so that words which say nothing
        about quality have next to none, however long a text is."""
        common = np.bincount(bucket, minlength=BUCKETS) >= LEAST_DOCUMENTS
        buckets, known = np.flatnonzero(common), common[bucket]
        row, at = row[known], (np.cumsum(common, dtype=np.int32) - 1)[bucket[known]]
        n, levels = len(grades), max(GOOD, int(grades.max(initial=0)))
        above = [(np.bincount(np.minimum(grades, levels), minlength=levels + 1)[k + 1 :].sum() + 0.5) / (n + 1) for k in range(levels)]
        start = np.log(1 / np.array(above) - 1)
        # The first threshold, then the logarithms of the steps between them.
        values = np.concatenate([np.zeros(len(buckets)), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1 if n else 1):
            weights, first, gaps = values[: len(buckets)], values[len(buckets)], np.exp(values[len(buckets) + 1 :])
            thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
            score = np.bincount(row, weights[at], minlength=n)
            tail = _logistic(score[:, None] - thresholds)
            full = np.concatenate([np.ones((n, 1)), tail, np.zeros((n, 1))], axis=1)
            slope = full * (1 - full)
            i = np.arange(n)
            chance = np.maximum(full[i, grades] - full[i, grades + 1], 1e-9)
            by_score = (slope[i, grades] - slope[i, grades + 1]) / chance / n
            by_threshold = np.array(
                [((grades == k) * slope[:, k + 1] - (grades == k + 1) * slope[:, k + 1]) @ (1 / chance) / n for k in range(levels)]
            )
            later = by_threshold[::-1].cumsum()[::-1]
            gradient = np.concatenate(
                [
                    np.bincount(at, by_score[row], minlength=len(buckets)) - shrink * weights - drop * np.tanh(weights / 0.02),
                    later[:1],
                    later[1:] * gaps,
                ]
            )
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            values += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        gaps = np.exp(values[len(buckets) + 1 :])
        return cls(buckets, values[: len(buckets)], values[len(buckets)] + np.concatenate([[0], np.cumsum(gaps)]), n)

    def tails(self, texts: pa.Array) -> np.ndarray:
        """For every text, the probabilities of a grade above 0, above 1, ..."""
        row, bucket = features(texts)
        at = np.minimum(np.searchsorted(self.buckets, bucket), max(0, len(self.buckets) - 1))
        known = self.buckets[at] == bucket if len(self.buckets) else np.zeros(len(bucket), bool)
        score = np.bincount(row[known], self.weights[at[known]], minlength=len(texts))
        return _logistic(score[:, None] - self.thresholds)

    def good(self, tails: np.ndarray, least: float) -> np.ndarray:
        """Whether texts with these ``tails`` are good with a probability of at
        least ``least``. Without ratings nothing speaks against any text."""
        return (tails[:, GOOD - 1] >= least) | (self.ratings == 0)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def graded(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from labels (doc_id, quality, toxic). A document with
    several labels has its lowest grade; rows that are neither toxic nor have a
    quality are unrated."""
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).otherwise(GOOD)
    return labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic = 1)").groupBy("doc_id").agg(F.min(grade).alias("grade"))


def fit_grades(documents: DataFrame, ratings: DataFrame, sample: int = RATED_SAMPLE) -> OrdinalModel:
    """Fit a model on up to ``sample`` rated documents, chosen by a hash of
    their id; of rows that repeat an id, one is used. Without ratings, every document gets the same scores, which
    say nothing about it, and is kept."""
    chosen = ratings.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rated = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch.column("text")):
                part = batch.slice(start, end - start)
                row, bucket = features(part.column("text"))
                order = np.argsort(row, kind="stable")
                found = np.split(bucket[order].astype(np.int32), np.cumsum(np.bincount(row, minlength=len(part)))[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("grade"), pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "grade", "features"]
                )

    described = rated.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, "doc_id long, grade int, features binary")
    rows = sorted(described.groupBy("doc_id", "grade").agg(F.min("features").alias("features")).collect())
    found = [np.frombuffer(r.features, np.int32) for r in rows]
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) for x in found])
    return OrdinalModel.fit(row, np.concatenate([*found, np.zeros(0, np.int32)]), np.array([r.grade for r in rows], np.int64))


def grade_documents(documents: DataFrame, model: OrdinalModel, least: float = LEAST_GOOD) -> DataFrame:
    """(doc_id, expected_grade, p_above_toxic, p_good, keep) of every document.
    A null text counts as empty. Rows are kept as they are; columns other than
    doc_id and text are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch.column("text")):
                part = batch.slice(start, end - start)
                tails = model.tails(part.column("text"))
                columns = [tails.sum(axis=1), tails[:, 0], tails[:, GOOD - 1], model.good(tails, least)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, columns)], ["doc_id", "expected_grade", "p_above_toxic", "p_good", "keep"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, expected_grade double, p_above_toxic double, p_good double, keep boolean"
    )


def good_documents(documents: DataFrame, model: OrdinalModel, least: float = LEAST_GOOD) -> DataFrame:
    """The documents that are good with a probability of at least ``least``,
    with all their columns; all documents if the model has no ratings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch.column("text")):
                part = batch.slice(start, end - start)
                yield part.filter(pa.array(model.good(model.tails(part.column("text")), least)))

    return documents.mapInArrow(run, documents.schema)


def selected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the corpus that pass the quality selection, with their
    expected grade and probabilities."""
    documents = read_table(spark, folder, "documents")
    model = fit_grades(documents, graded(read_table(spark, folder, "labels")))
    return grade_documents(documents, model).where("keep")
