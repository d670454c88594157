"""Fixity audit of web archives kept in several places, by Merkle trees.

Every record of an archive (WARC) file is hashed. Records lie in ranges of
offsets; the hash of a range covers its records in order, and sixteen ranges
make the next larger one, up to one root for the whole file. Two replicas are
compared at their roots. Only where hashes differ does the comparison go down
to the next smaller ranges, so an intact file costs one comparison and a
damaged record is located without looking at the records around it. A lost or
added record shifts all later ones of its file; these are recognised by their
digests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch

#: Bytes of an archive file in a range of the lowest level.
RANGE = 1 << 16
FAN_OUT = 16


def _hash_in_order(order: str) -> Column:
    pairs = F.array_sort(F.collect_list(F.struct(order, "hash")))
    return F.sha2(F.concat_ws("|", F.transform(pairs, lambda pair: F.concat_ws(":", pair[order].cast("string"), pair["hash"]))), 256)


def hash_records(records: DataFrame) -> DataFrame:
    """(archive, offset, n_bytes, digest) of every record. A null record
    counts as empty."""
    content = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    return records.select("archive", F.col("offset").cast("long"), F.length(content).cast("long").alias("n_bytes"), F.sha2(content, 256).alias("digest"))


def _store_levels(leaves: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """(replica, archive, node, hash) of each level, from the lowest ranges to
    the roots. A node's parent is node div FAN_OUT."""
    node = F.floor(F.col("offset") / RANGE).alias("node")
    own = F.sha2(F.concat_ws(":", "n_bytes", "digest"), 256).alias("hash")
    children, order = leaves.select("replica", "archive", node, "offset", own), "offset"
    widest = (leaves.agg(F.max("offset")).first()[0] or 0) // RANGE
    levels: list[DataFrame] = []
    while True:
        level = children.groupBy("replica", "archive", "node").agg(_hash_in_order(order).alias("hash"))
        levels.append(scratch.store(level, f"level_{len(levels)}"))
        if not widest:
            return levels
        widest //= FAN_OUT
        children, order = levels[-1].select("replica", "archive", F.floor(F.col("node") / FAN_OUT).alias("node"), F.col("node").alias("child"), "hash"), "child"


def _of(replica: int, value: Column) -> Column:
    return F.max(F.when(F.col("replica") == replica, value))


def _paired(records: DataFrame, *keys: str) -> DataFrame:
    """(archive, a, b): the first record of each replica with equal ``keys`` in
    an archive, then the second, and so on; null where one has fewer."""
    order = Window.partitionBy("replica", "archive", *keys).orderBy("record.offset")
    pairs = records.withColumn("turn", F.row_number().over(order)).groupBy("archive", *keys, "turn")
    return pairs.agg(_of(0, F.col("record")).alias("a"), _of(1, F.col("record")).alias("b")).select("archive", "a", "b")


def _apart(pairs: DataFrame, *more: Column) -> DataFrame:
    """Pairs as single records again: (archive, replica, record)."""
    sides = F.array(*(F.struct(F.lit(i).alias("replica"), F.col(side).alias("record")) for i, side in enumerate("ab")))
    return pairs.select("archive", *more, F.explode(sides).alias("side")).select("*", "side.*").drop("side").where("record IS NOT NULL")


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records in which two replicas differ: (archive, offset, status,
    n_bytes, digest, other_n_bytes, other_digest).

    Both need archive, offset and record; other columns are ignored. The
    status is ``changed``, ``missing`` (only in the first replica) or ``added``
    (only in the second). An archive file that one replica lacks is missing or
    added record by record. Records of a null archive or offset are left out.
    A record that only lies elsewhere in its archive isn't reported. A changed
    one that was shifted is found between the same neighbours if it kept its
    size; its offset is that in the first replica.
    If a replica repeats an offset, the record with the greatest digest counts.
    Equal replicas, also empty ones, give no rows.
    """
    spark = first.sparkSession
    with Scratch(spark, "fixity") as scratch:
        both = reduce(
            DataFrame.unionAll, [hash_records(records).withColumn("replica", F.lit(i)) for i, records in enumerate((first, second))]
        )
        once = both.where("archive IS NOT NULL AND offset IS NOT NULL").groupBy("replica", "archive", "offset").agg(
            F.max(F.struct("digest", "n_bytes")).alias("record")
        )
        leaves = scratch.store(once.select("replica", "archive", "offset", "record.*"), "leaves")
        different = None
        for level in reversed(_store_levels(leaves, scratch)):
            if different is not None:
                parents = different.withColumnRenamed("node", "parent")
                level = level.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(parents, ["archive", "parent"], "left_semi")
            hashes = level.groupBy("archive", "node").agg(_of(0, F.col("hash")).alias("a"), _of(1, F.col("hash")).alias("b"))
            different = hashes.where("NOT (a <=> b)").select("archive", "node")
        suspects = leaves.withColumn("node", F.floor(F.col("offset") / RANGE)).join(different, ["archive", "node"], "left_semi")
        record = F.struct("offset", "n_bytes", "digest").alias("record")
        same = _paired(suspects.select("replica", "archive", "digest", record), "digest")
        known = F.when(F.col("b").isNotNull(), F.col("a.offset")).alias("known")
        before = Window.partitionBy("replica", "archive").orderBy("record.offset")
        placed = _apart(same, known).withColumn("neighbour", F.last("known", ignorenulls=True).over(before)).where("known IS NULL")
        near = scratch.store(_paired(placed.withColumn("size", F.col("record.n_bytes")), "neighbour", "size"), "near")
        lone = _apart(near.where("a IS NULL OR b IS NULL")).withColumn("place", F.col("record.offset"))
        sides = near.where("a IS NOT NULL AND b IS NOT NULL").unionAll(_paired(lone, "place"))
        found = sides.select(
            "archive",
            F.coalesce("a.offset", "b.offset").alias("offset"),
            F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed").alias("status"),
            F.col("a.n_bytes").alias("n_bytes"),
            F.col("a.digest").alias("digest"),
            F.col("b.n_bytes").alias("other_n_bytes"),
            F.col("b.digest").alias("other_digest"),
        )
        return scratch.store(found, "damage", keep=True)
