"""Cluster vectors around centroids, skipping comparisons that can't matter.

Vectors are turned into whole numbers, so sums and distances are exact and the
result doesn't depend on how rows are spread over tasks.

Every vector keeps an upper bound of the distance to its own centroid and a
lower bound of the distance to all others. Once centroids have moved, the
bounds are adjusted, and only vectors whose bounds overlap are compared with
all centroids again. The lower bound would have to loosen by the full way that
another centroid moved only for vectors straight in front of it. A cluster's
vectors lie in a sphere, and the angle at which the moving centroid sees that
sphere, measured in the plane through the sphere's centre and the way moved,
limits how much closer it can have come to any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch
from skyledger.sources.tables import read_table

#: Components of this size or more could overflow a distance of 64 bits.
TOO_LARGE = 1 << 26
#: Share of a bound that covers the rounding of its calculation.
ROUNDING = 1e-7

STATE = "vec_id long, vector array<int>, cluster int, before int, upper double, lower double"
CLUSTERED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much closer centroid j can have come to a vector of cluster i, for
    every i and j. Negative values say how far it has moved away at least.

    ``radius`` is that of the sphere around old centroid i that holds the
    cluster's vectors. Moving along a straight way, the distance to a vector
    shrinks by the cosine of the angle between the way and the vector. That
    angle is at least the one towards the sphere's centre, less half the angle
    that the sphere covers from the nearest point of the way."""
    way = (new - old).astype(float)
    length = np.sqrt((way**2).sum(axis=1))
    towards = (old[:, None, :] - old[None, :, :]).astype(float)  # from centroid j to the centre of sphere i
    distance = np.sqrt((towards**2).sum(axis=2))
    along = (towards * way[None, :, :]).sum(axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        share = np.clip(along / length**2, 0, 1)
        nearest = np.sqrt(((towards - share[:, :, None] * way[None, :, :]) ** 2).sum(axis=2))
        angle = np.arccos(np.clip(along / (distance * length), -1, 1))
        covered = np.arcsin(np.clip(radius[:, None] / nearest, 0, 1))
        closer = length * np.cos(np.maximum(angle - covered, 0))
    outside = (radius[:, None] < nearest) & (length > 0)
    return np.where(outside, closer, length) + ROUNDING * (distance + length)


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid."""
    return np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)


def _assign(centroids: np.ndarray, drift: np.ndarray, closer: np.ndarray) -> Callable:
    """Assign vectors to their nearest centroid, given how far each centroid
    moved and how much closer others may have come to each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            before = batch.column("cluster").to_numpy()
            cluster = before.copy()
            known = np.maximum(before, 0)
            upper = batch.column("upper").to_numpy() + drift[known]
            lower = batch.column("lower").to_numpy() - closer[known]
            unsure = np.flatnonzero((before < 0) | (upper * (1 + ROUNDING) >= lower))
            if len(unsure):
                squares = _squares(_vectors(batch.take(pa.array(unsure))), centroids)
                nearest = squares.argmin(axis=1)  # the first of equally near ones
                cluster[unsure] = nearest
                at = np.arange(len(unsure))
                upper[unsure] = np.sqrt(squares[at, nearest])
                others = squares.astype(float)
                others[at, nearest] = np.inf
                lower[unsure] = np.sqrt(others.min(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), *map(pa.array, (cluster, before, upper, lower))],
                ["vec_id", "vector", "cluster", "before", "upper", "lower"],
            )

    return run


def _changes(k: int) -> Callable:
    """For a task: what its vectors add to the sum and size of each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not len(batch):
                continue
            values = np.pad(_vectors(batch), ((0, 0), (1, 0)), constant_values=1)
            total = np.zeros((k, values.shape[1]), np.int64) if total is None else total
            for column, sign in (("cluster", 1), ("before", -1)):
                cluster = batch.column(column).to_numpy()
                for i in np.unique(cluster[cluster >= 0]):
                    total[i] += sign * values[cluster == i].sum(axis=0)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(total.tolist())], ["cluster", "total"])

    return run


def _added(state: DataFrame, k: int, size: int) -> np.ndarray:
    """Change of every cluster's size and sum, in exact whole numbers."""
    moved = state.where("cluster != before").select("vector", "cluster", "before")
    parts = moved.mapInArrow(_changes(k), "cluster int, total array<long>").select("cluster", F.posexplode("total"))
    out = np.zeros((k, size + 1), object)
    for cluster, at, value in parts.groupBy("cluster", "pos").agg(F.sum("col")).collect():  # k * (size + 1) rows at most
        out[cluster, at] = value
    return out


def _measure(centroids: np.ndarray) -> Callable:
    """The squared distance of every vector to its own centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                distance = ((_vectors(batch) - centroids[batch.column("cluster").to_numpy()]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("cluster"), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    return run


def whole_numbers(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, vector) of the vectors with exactly ``size`` components that
    are all there and finite, each times ``scale`` and rounded down."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < TOO_LARGE, F.lit(False)))
    kept = vectors.where((F.size("embedding") == size) & fits)
    return kept.select(F.col("vec_id").cast("long"), scaled.cast("array<int>").alias("vector"))


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)
    of every vector: its cluster, the squared distance to the centroid, the
    sum of these over its cluster and over all, and a digest of the centroid.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Vectors
    of another size than ``size``, with missing or non-finite components or
    with components beyond 2**26 / ``scale`` are left out. The first centroids
    are ``k`` vectors picked by a hash of their vec_id, fewer if there are
    fewer. Rows that repeat a vec_id each count, also one of null. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    kept = whole_numbers(vectors, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([x.vector for x in kept.orderBy(order, "vector").select("vector").limit(k).collect()], np.int64)
    k = len(centroids)
    if not k:
        return spark.createDataFrame([], CLUSTERED)
    state = kept.selectExpr("vec_id", "vector", "-1 AS cluster", "-1 AS before", "0D AS upper", "0D AS lower")
    totals, drift, closer = np.zeros((k, size + 1), object), np.zeros(k), np.zeros(k)
    with Scratch(spark, "centroids") as scratch:
        for number in range(rounds + 1):
            state = scratch.store(state.mapInArrow(_assign(centroids, drift, closer), STATE), f"state_{number}")
            if number:
                scratch.drop(f"state_{number - 1}")
            if number == rounds:
                break
            totals = totals + _added(state, k, size)
            moved = np.array([[x // row[0] for x in row[1:]] if row[0] else old for row, old in zip(totals, centroids.tolist())], np.int64)
            if (moved == centroids).all():
                break  # further rounds would change nothing
            radius = np.zeros(k)
            for cluster, most in state.groupBy("cluster").agg(F.max("upper")).collect():  # k rows
                radius[cluster] = most * (1 + ROUNDING)
            near = approach(centroids, moved, radius)
            np.fill_diagonal(near, -np.inf)
            drift, closer = np.sqrt(((moved - centroids).astype(float) ** 2).sum(axis=1)), near.max(axis=1)
            centroids = moved
        placed = scratch.store(state.mapInArrow(_measure(centroids), "vec_id long, cluster int, distance long"), "placed", keep=True)
    sums = dict(map(tuple, placed.groupBy("cluster").agg(F.sum("distance")).collect()))  # k rows
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    clusters = [(i, sums[i], sum(sums.values()), digests[i]) for i in sums]
    found = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", *found.columns[1:])


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of the corpus with its cluster."""
    return clustered(read_table(spark, folder, "embeddings"))
