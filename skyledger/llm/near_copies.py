"""Groups of near-identical documents, found by probability MinHash.

Each text becomes a weighted set of word shingles. Shingles "arrive" at the
slots of a signature as Poisson processes, faster the heavier they are; each
slot keeps its first arrival, and a text stops drawing once no later arrival
could win a slot. Two texts agree in a slot with the probability Jaccard
similarity of their sets. Bands of slots bring likely copies together, and
every link is then verified on the shingles themselves.

A group of many near copies isn't expanded into pairs. Every text is first
compared with the most typical text it shares a band with; that joins most of
a group. Only texts that share a band and are still in different groups are
then compared with each other, provided that their signatures allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.id_filter import maybe_in
from skyledger.llm.scratch import Scratch
from skyledger.llm.shingles import blocks, mix, powers, shingles, weighted
from skyledger.sources.tables import read_table

BANDS, ROWS = 32, 8
SLOTS = BANDS * ROWS
SIMILARITY = 0.8
#: Three standard errors of a similarity of 0.8 estimated from SLOTS slots.
SLACK = 0.075
#: Comparisons with one text that go to the same task.
PAIRS_PER_TASK = 500


def signatures(row: np.ndarray, keys: np.ndarray, weights: np.ndarray, texts: int, slots: int = SLOTS) -> np.ndarray:
    """For each of ``texts`` weighted sets, the key that arrives first at each
    slot. ``row`` says which set a key belongs to. Empty sets get zeros."""
    first = np.full(texts * slots, np.inf)
    winner = np.zeros(texts * slots, np.uint64)
    last = np.full(texts, np.inf)
    time, drawn = np.zeros(len(row)), np.uint64(0)
    while len(row):
        ahead = int(np.clip(4096 // len(row), 1, 64))  # few sets left: draw several arrivals at once
        number = drawn + np.arange(1, ahead + 1, dtype=np.uint64)
        random = mix(keys[:, None] ^ mix(number)[None, :])
        gaps = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weights[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        slot = row[:, None] * slots + (mix(random) % np.uint64(slots)).astype(np.int64)
        soon = times < last[row][:, None]
        at, when, key = slot[soon], times[soon], np.broadcast_to(keys[:, None], times.shape)[soon]
        np.minimum.at(first, at, when)
        won = first[at] == when
        winner[at[won]] = key[won]
        last = first.reshape(texts, slots).max(axis=1)
        time, drawn = times[:, -1], drawn + np.uint64(ahead)
        going = time < last[row]
        row, keys, weights, time = row[going], keys[going], weights[going], time[going]
    return winner.reshape(texts, slots)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, key, text -> doc_id, key, bands, sketch.

    The sketch packs four bits of every slot, which is enough to estimate a
    similarity. Texts without words have no bands."""
    scale = powers(np.uint64(0xD1342543DE82EF95), ROWS + 1)[1:]
    shifts = np.arange(0, 64, 4, dtype=np.uint64)
    for batch in batches:
        for start, end in blocks(batch.column("text")):
            part = batch.slice(start, end - start)
            row, keys, weights = weighted(shingles(part.column("text")))
            signed = mix(signatures(row, keys, weights, len(part)))
            bands = mix((signed.reshape(-1, BANDS, ROWS) * scale).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            nibbles = (signed & np.uint64(15)).reshape(len(part), -1, 16)
            sketch = np.bitwise_or.reduce(nibbles << shifts, axis=2)
            some = np.bincount(row, minlength=len(part)) > 0
            ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("key"),
                    pa.ListArray.from_arrays(ends, pa.array(bands[some].ravel().view(np.int64))),
                    pa.ListArray.from_arrays(
                        np.arange(0, sketch.size + 1, sketch.shape[1], dtype=np.int32), pa.array(sketch.ravel().view(np.int64))
                    ),
                ],
                ["doc_id", "key", "bands", "sketch"],
            )


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets, each given
    as (ascending distinct keys, weights)."""
    keys = np.union1d(a[0], b[0])
    x, y = np.zeros(len(keys)), np.zeros(len(keys))
    x[np.searchsorted(keys, a[0])], y[np.searchsorted(keys, b[0])] = a[1], b[1]
    with np.errstate(divide="ignore"):
        order = np.argsort(-x / np.where(y > 0, y, 1e-300), kind="stable")
    x, y = x[order], y[order]
    upper, lower = np.cumsum(x), y.sum() - np.cumsum(y)
    both = (x > 0) & (y > 0)
    return float((1 / (upper[both] / x[both] + lower[both] / y[both])).sum())


def _verify(least: float):
    """Rows of a head text followed by its members -> the similar pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, of = None, None
        for batch in batches:
            for start, end in blocks(batch.column("text")):
                part = batch.slice(start, end - start)
                row, keys, weights = weighted(shingles(part.column("text")))
                cut = np.searchsorted(row, np.arange(len(part) + 1))
                found = []
                for i, (a, b) in enumerate(zip(part.column("a").to_pylist(), part.column("b").to_pylist())):
                    own = keys[cut[i] : cut[i + 1]], weights[cut[i] : cut[i + 1]]
                    if b is None:
                        head, of = own, a
                    elif of == a and (likeness := probability_jaccard(head, own)) >= least:
                        found.append((a, b, likeness))
                if found:
                    a, b, s = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(s)], ["a", "b", "similarity"])

    return run


def similar_pairs(pairs: DataFrame, texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts (key, text) are similar.

    The partners of a text come to it in shares of about PAIRS_PER_TASK, each
    led by a copy of the text, and stream past it."""
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / PAIRS_PER_TASK).cast("int").alias("shares"))
    heads = (
        shares.join(texts.withColumnRenamed("key", "a"), "a")
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select("a", "share", F.lit(None).cast("long").alias("b"), "text")
    )
    members = (
        pairs.join(shares, "a")
        .withColumn("share", F.pmod(F.xxhash64("b"), F.col("shares")).cast("int"))
        .select("a", "share", "b")
        .join(texts.withColumnRenamed("key", "b"), "b")
        .select("a", "share", "b", "text")
    )
    together = heads.unionAll(members).repartition("a", "share").sortWithinPartitions("a", "share", F.col("b").asc_nulls_first())
    return together.select("a", "b", "text").mapInArrow(_verify(least), "a long, b long, similarity double")


def _agreement(a: str, b: str):
    """Similarity by the sketches in columns ``a`` and ``b``. Four bits of
    different keys are the same in one of sixteen slots, which is taken off."""
    ones = F.lit(0x1111111111111111)
    differ = F.lit(0)
    for i in range(SLOTS // 16):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differ = differ + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(ones))
    return 1 - differ / SLOTS * (16 / 15)


def near_copies(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every document: equal class ids mark documents
    linked by a chain of texts that are similar from one to the next. The
    class id is the smallest doc_id of the class.

    ``documents`` needs doc_id and text; other columns are ignored. A null
    text counts as empty, and empty texts are copies of each other. Rows with
    a null doc_id are left out. Rows that repeat a doc_id give one row; if
    their texts differ, the document is linked with whatever one of them is
    similar to. Whole texts are told apart by hashes of 64 bits. An empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("key"), "text")
    with Scratch(spark, "near_copies") as scratch:
        signed = scratch.store(rows.mapInArrow(_sign, "doc_id long, key long, bands array<long>, sketch array<long>"), "signed")
        # Exact copies have the same key, and one signature stands for them all.
        signs = scratch.store(signed.select("key", "bands", "sketch").dropDuplicates(["key"]), "signs")
        entries = signs.select("key", F.posexplode("bands").alias("band", "value")).select(F.xxhash64("band", "value").alias("bucket"), "band", "key")
        sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        shared = scratch.store(entries.join(sizes, "bucket"), "shared")
        typical = shared.groupBy("key").agg(F.sum("size").alias("typical"))
        wanted = typical.select("key")
        texts = rows.select("key", "text").where(maybe_in(wanted, "key"))
        texts = scratch.store(texts.join(wanted, "key", "left_semi").dropDuplicates(["key"]), "texts")
        members = shared.join(typical, "key").select("bucket", "key", F.struct("typical", "key").alias("rank"))
        leads = members.groupBy("bucket").agg(F.max("rank").alias("lead"))
        nearest = members.join(leads, "bucket").groupBy("key").agg(F.max("lead").alias("lead"))
        stars = nearest.select(F.col("lead.key").alias("a"), F.col("key").alias("b")).where("a != b")
        links = scratch.store(similar_pairs(stars, texts, similarity), "star_links")
        grouped = scratch.store(connected_components(links.select("a", "b"), scratch, "stars"), "grouped")

        placed = shared.select("bucket", "band", "key").join(grouped.withColumnRenamed("node", "key"), "key", "left").select(
            "bucket", "band", "key", F.coalesce("root", "key").alias("root")
        )
        # Most texts of a bucket are in one group by now. Only the others need
        # a partner, so the group's texts aren't held against each other.
        groups = placed.groupBy("bucket", "root").agg(F.count("*").alias("size")).groupBy("bucket")
        mixed = groups.agg(F.count("*").alias("groups"), F.max(F.struct("size", "root")).alias("most")).where("groups > 1")
        mixed = mixed.select("bucket", F.col("most.root").alias("main"))
        open_ = placed.join(mixed, "bucket").join(signs.select("key", F.struct("bands", "sketch").alias("sign")), "key")
        open_ = scratch.store(open_, "open")
        left = open_.select("bucket", "band", "main", F.col("key").alias("a"), F.col("root").alias("root_a"), F.col("sign").alias("sign_a"))
        right = open_.where("root != main").select("bucket", F.col("key").alias("b"), F.col("root").alias("root_b"), F.col("sign").alias("sign_b"))
        apart = (F.col("root_a") != F.col("root_b")) & ((F.col("root_a") == F.col("main")) | (F.col("a") < F.col("b")))
        close = _agreement("sign_a.sketch", "sign_b.sketch") >= similarity - SLACK
        # A pair that shares several bands comes from the first of them only.
        bands_agree = F.zip_with("sign_a.bands", "sign_b.bands", lambda x, y: x == y)
        first = F.array_position(bands_agree, True) == F.col("band") + 1
        rest = left.join(right, (left.bucket == right.bucket) & apart & close & first).select("a", "b")
        rest = scratch.store(rest, "rest")
        more = scratch.store(similar_pairs(rest, texts, similarity), "more_links")

        ids = signed.select("doc_id", "key")
        several = ids.groupBy("doc_id").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a != b").select("doc_id", "a")
        same_id = ids.join(several, "doc_id").where("key != a").select("a", F.col("key").alias("b"))
        joined = connected_components(links.select("a", "b").unionAll(more.select("a", "b")).unionAll(same_id), scratch, "all")
        lowest = ids.groupBy("key").agg(F.min("doc_id").alias("lowest"))
        linked = lowest.join(joined.withColumnRenamed("node", "key"), "key", "left").select("key", F.coalesce("root", "key").alias("root"), "lowest")
        linked = scratch.store(linked, "linked")
        classes = linked.groupBy("root").agg(F.min("lowest").alias("class_id"))
        named = linked.select("key", "root").join(classes, "root").select("key", "class_id")
        return scratch.store(ids.distinct().join(named, "key").select("doc_id", "class_id").distinct(), "classes", keep=True)


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One row of each class of near copies, with all its columns: the one
    with the smallest doc_id, where no id counts as larger than any.

    Rows are told apart by numbers of their own, so that doc_ids may repeat,
    be null or belong to several texts."""
    with Scratch(documents.sparkSession, "without_near_copies") as scratch:
        # Written, since Spark may number the rows differently the next time.
        numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
        numbered = scratch.store(numbered, "numbered", keep=True)
        classes = near_copies(numbered.select(F.col("row").alias("doc_id"), "document.text")).withColumnRenamed("doc_id", "row")
        ids = numbered.select("row", F.col("document.doc_id").alias("doc_id"))
        rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
        kept = classes.join(ids, "row").groupBy("class_id").agg(F.min(rank)["row"].alias("row"))
        return numbered.join(kept, "row", "left_semi").select("document.*")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with its class of near copies."""
    return near_copies(read_table(spark, folder, "documents"))
