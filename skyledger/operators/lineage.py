"""Table lineage from a log of read/write events.

Reachability is a breadth-first search run as DataFrame joins: each level joins
the current frontier with the (distinct, small) edge table, drops pairs
already reached, and stops when a level adds nothing. The reached set and the
frontier are checkpointed to the shared checkpoint folder every level, so
their lineage stays one level deep and a lost executor costs one level.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import FILE_SOURCE_LABEL
from skyledger.session import checkpoint_root


def source_label(col: str = "source_table_full_name"):
    """The source table name, or the file placeholder when NULL or empty."""
    return F.coalesce(F.nullif(F.col(col), F.lit("")), F.lit(FILE_SOURCE_LABEL))


def recent_edges(
    events: DataFrame, today: dt.date | str = "2026-09-01", days: int = 7, prefix: str = "flightops."
) -> DataFrame:
    """Distinct source-to-target edges of the last ``days`` days whose target
    starts with ``prefix`` (exact, case-sensitive)."""
    target = F.col("target_table_full_name")
    return (
        events.where(
            (F.col("event_date") >= F.date_sub(F.lit(str(today)).cast("date"), days))
            & target.startswith(prefix)
        )
        .select(source_label().alias("source"), target.alias("target"))
        .distinct()
        .orderBy("target", "source")
    )


def last_activity(events: DataFrame) -> DataFrame:
    """Per written table: writes, distinct runs, first and last write and the
    sorted distinct source tables (bounded by the number of tables)."""
    src = F.col("source_table_full_name")
    return (
        events.where(F.col("target_table_full_name").isNotNull())
        .groupBy(F.col("target_table_full_name").alias("target"))
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count_distinct("run_id").alias("runs"),
            F.min("event_time").alias("first_write"),
            F.max("event_time").alias("last_write"),
            F.array_sort(F.collect_set(F.when(src.isNotNull() & (src != ""), src))).alias("sources"),
        )
    )


def table_edges(events: DataFrame) -> DataFrame:
    """Distinct table-to-table edges: both names non-NULL, source non-empty."""
    src, tgt = F.col("source_table_full_name"), F.col("target_table_full_name")
    return (
        events.where(src.isNotNull() & (src != "") & tgt.isNotNull())
        .select(src.alias("src"), tgt.alias("dst"))
        .distinct()
    )


def labelled_edges(events: DataFrame) -> DataFrame:
    """Distinct edges with a non-NULL target, file reads labelled as one source."""
    tgt = F.col("target_table_full_name")
    return events.where(tgt.isNotNull()).select(source_label().alias("src"), tgt.alias("dst")).distinct()


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def downstream(edges: DataFrame, start: str) -> DataFrame:
    """Every table reachable from ``start`` by one or more edges, with the
    fewest edges needed; ``start`` itself is never listed."""
    edges = _cut(edges)
    spark = edges.sparkSession
    reached = spark.createDataFrame([(start, 0)], "node string, hops int")
    frontier = reached
    hops = 0
    while True:
        hops += 1
        step = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        step = _cut(step)
        if step.isEmpty():
            break
        reached = _cut(reached.unionByName(step))
        frontier = step
    return reached.where(F.col("node") != start).select(F.col("node").alias("table_name"), "hops")


def upstream(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """For each table in ``targets`` (column ``table_name``), every node
    reachable by following edges backward, with the fewest edges and whether
    that node has no incoming edge. A table is never its own upstream."""
    edges = _cut(edges)
    roots = edges.select(F.col("src").alias("upstream")).distinct().join(
        edges.select(F.col("dst").alias("upstream")).distinct(), "upstream", "left_anti"
    )
    frontier = (
        targets.join(edges, targets["table_name"] == edges["dst"])
        .select("table_name", F.col("src").alias("upstream"))
        .where(F.col("upstream") != F.col("table_name"))
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    frontier = _cut(frontier)
    reached = frontier
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        step = (
            frontier.join(edges, frontier["upstream"] == edges["dst"])
            .select("table_name", F.col("src").alias("upstream"))
            .where(F.col("upstream") != F.col("table_name"))
            .distinct()
            .join(reached.select("table_name", "upstream"), ["table_name", "upstream"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        frontier = _cut(step)
        reached = _cut(reached.unionByName(frontier))
    marked = roots.withColumn("is_root", F.lit(True))
    return (
        reached.join(marked, "upstream", "left")
        .select("table_name", "upstream", F.col("hops").cast("int"), F.coalesce("is_root", F.lit(False)).alias("is_root"))
    )
