"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the
    smallest node of its component.

    Alternates two steps until the links settle into stars. Each points a
    node's neighbours to the smallest of them: first its larger neighbours,
    then, among what is left, its smaller ones. The number of steps grows with
    the logarithm of a component's size. Every step is written to shared
    storage, and minima are combined before they are shuffled, so a node with
    very many links costs no more than any other.
    """
    edges = scratch.store(_directed(links), f"{name}_0")
    before, step = None, 0
    while True:
        step += 1
        small = _point_to_smallest(edges, larger=False)
        large = _point_to_smallest(small, larger=True)
        edges = scratch.store(large, f"{name}_{step}")
        scratch.drop(f"{name}_{step - 1}")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller."""
    return (
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _point_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link every node's neighbours (the larger ones, or else the smaller ones
    and the node itself) to the smallest of its neighbours and itself."""
    if larger:
        around = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select("a", "b")
    smallest = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    if larger:
        moved = around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = around.join(smallest, "a").select("b", "root").toDF("a", "b").unionAll(smallest.toDF("a", "b"))
    return _directed(moved)
