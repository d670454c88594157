"""The airport route network: connected components and a random-surfer
(PageRank) hub score.

Both are iterative DataFrame jobs over the distinct route edges, a table
bounded by the number of airport pairs, never by the number of legs. Each
iteration is a join of the node table with the edge table plus an
aggregation; the node table is checkpointed to the shared checkpoint folder
every few iterations so plans stay short and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import IterationState, materialize


def route_links(flights: DataFrame) -> DataFrame:
    """Directed (origin, dest, legs) with both codes non-NULL and non-empty."""
    o, d = F.col("origin"), F.col("dest")
    return (
        flights.where(o.isNotNull() & (o != "") & d.isNotNull() & (d != ""))
        .groupBy(o.alias("src"), d.alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def connected_components(links: DataFrame, steps_per_job: int = 3) -> DataFrame:
    """Label every airport with the smallest code of its component (undirected
    links), by iterated minimum-label propagation, and count component sizes.

    ``steps_per_job`` propagation steps run as one Spark job. Each row carries
    its label from before the job; labels only ever decrease, so a job that
    changes none has reached the fixed point."""
    pairs = links.select("src", "dst")
    state = IterationState(every=2)
    undirected = materialize(
        pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = materialize(undirected.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))

    def step(current: DataFrame) -> DataFrame:
        offered = (
            undirected.join(current, undirected["src"] == current["node"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        return current.join(offered, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"), "old"
        )

    settled = False
    while not settled:
        labels = labels.withColumn("old", F.col("label"))
        for _ in range(steps_per_job):
            labels = step(labels)
        labels = state.keep(labels)
        settled = labels.where(F.col("label") < F.col("old")).isEmpty()
        state.release(keep_last=2)
    labels = materialize(labels.select("node", "label"))
    state.close()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("airport_icao"), F.col("label").alias("component_id"), "component_size"
    )


def hub_scores(
    links: DataFrame,
    damping: float = 0.85,
    relative_error: float = 1e-7,
    steps_per_job: int = 5,
) -> DataFrame:
    """Weighted PageRank: r(v) = (1-d)/N + d * (sum_o r(o) w(o,v)/W(o) + S/N),
    S being the score held by nodes without outgoing links.

    Each step computes a(v) = d * sum_o r(o) w(o,v)/W(o) and sets
    r(v) = a(v) + (1 - sum a)/N, the same update because scores always sum to
    one; the sum is a window over the node table (bounded by the number of
    airports), so ``steps_per_job`` steps (k) run as one Spark job and only the
    largest change since the job before reaches the driver.

    Iteration stops once every score is provably within ``relative_error`` of
    the fixed point: the L1 distance to it is at most d^k/(1-d^k) times the L1
    change of the last k steps, that change is at most N times the largest
    single change, and every score is at least (1-d)/N.
    """
    state = IterationState(every=2)
    out_weight = links.groupBy("src").agg(F.sum("w").alias("out_w"))
    # Read by every step: checkpointed once, outside the iteration state.
    transitions = materialize(
        links.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    nodes = materialize(
        links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    shrink = damping**steps_per_job
    tolerance = relative_error * (1 - damping) * (1 - shrink) / (shrink * max(n, 1) ** 2)
    everything = Window.partitionBy()

    # Steps join through shuffles rather than broadcasts: a broadcast inside a
    # chain of steps runs as its own blocking job per step, while shuffles of
    # these node- and route-sized tables pipeline within one job.
    def step(ranks: DataFrame) -> DataFrame:
        flow = (
            transitions.join(ranks, transitions["src"] == ranks["node"])
            .groupBy(F.col("dst").alias("node"))
            .agg((F.sum(F.col("r") * F.col("p")) * damping).alias("a"))
        )
        attracted = nodes.join(flow, "node", "left").select("node", F.coalesce("a", F.lit(0.0)).alias("a"))
        return attracted.select("node", (F.col("a") + (1.0 - F.sum("a").over(everything)) / n).alias("r"))

    ranks = nodes.withColumn("r", F.lit(1.0 / max(n, 1)))
    change = None
    while n and (change is None or change >= tolerance):
        before = ranks.select("node", F.col("r").alias("old"))
        for _ in range(steps_per_job):
            ranks = step(ranks)
        ranks = state.keep(ranks.join(before, "node"))
        change = ranks.agg(F.max(F.abs(F.col("r") - F.col("old")))).first()[0]
        state.release(keep_last=2)
    ranks = materialize(ranks.select("node", "r"))
    state.close()
    rank_order = Window.orderBy(F.col("r").desc(), F.col("node").asc())
    return ranks.select(
        F.col("node").alias("airport_icao"),
        F.col("r").alias("hub_score"),
        F.row_number().over(rank_order).cast("int").alias("hub_rank"),
    )
