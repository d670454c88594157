"""Benchmark passages inside documents, by MinHash containment search.

A test item is short and a document may be very long, so their similarity says
little; what counts is the share of the item's word shingles that the document
contains. Items are partitioned by size. Each partition has its own sketch
size (the smallest hashes of an item's shingles) and its own number of them
that a document must hold before it becomes a candidate. Candidates are
verified on all shingles of the item. An item shorter than a shingle is looked
for as one run of words.

Punctuation at the edges of words doesn't count, so that a passage is found in
quotes or brackets too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.shingles import Shingles, blocks, joined_words, words
from skyledger.sources.tables import read_table

CONTAINMENT = 0.8
WIDTH = 5
#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
#: (shingles of an item up to, size of its sketch, hits that make a candidate).
#: An item that a document contains to 0.8 fails its number of hits in fewer
#: than one of a thousand cases; small items are sketched whole.
PARTITIONS = ((16, 16, 0.8), (64, 24, 0.5), (256, 32, 0.55), (np.inf, 48, 0.6))

_SPACE, _MARK = r"\t-\r ", r"\p{P}`<>"


def bare_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word, without the punctuation at its edges. Words
    of nothing but punctuation stay as they are."""
    texts = pc.replace_substring_regex(texts, rf"([^{_SPACE}{_MARK}])[{_MARK}]+([{_SPACE}]|$)", r"\1\2")
    return words(pc.replace_substring_regex(texts, rf"(^|[{_SPACE}])[{_MARK}]+([^{_SPACE}{_MARK}])", r"\1\2"))


@dataclass
class ContainmentIndex:
    """Sketches and full shingle sets of up to ITEMS_PER_PASS items."""

    item_ids: np.ndarray
    sets: list[np.ndarray]
    sketch: np.ndarray  # sorted hashes
    owner: np.ndarray  # item of each
    needed: np.ndarray  # hits that make a candidate
    widths: list[int]  # of the items' shingles, in words

    @classmethod
    def build(cls, items: list[tuple[int, np.ndarray]], widths: list[int]) -> "ContainmentIndex":
        hashes, owner, needed = [], [], []
        for i, (_, own) in enumerate(items):
            _, size, share = next(x for x in PARTITIONS if len(own) <= x[0])
            hashes.append(own[:size])
            owner.append(np.full(len(hashes[-1]), i))
            needed.append(int(np.ceil(share * len(hashes[-1]) - 1e-9)))
        sketch, owner = np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate(owner or [np.zeros(0, np.int64)])
        order = np.argsort(sketch, kind="stable")
        return cls(np.array([i for i, _ in items], np.int64), [own for _, own in items], sketch[order], owner[order], np.array(needed, np.int64), widths)

    def search(self, texts: pa.Array, least: float) -> list[tuple[int, int, float]]:
        """(row, item, containment) of the items that a block of texts holds."""
        row, word = bare_words(texts)
        each = [joined_words(row, word, len(texts), width) for width in self.widths]
        found = Shingles(*(np.concatenate([getattr(x, name) for x in each] or [np.zeros(0, np.int64)]) for name in ("row", "hashes")))
        if len(each) > 1:
            order = np.argsort(found.row, kind="stable")
            found = Shingles(found.row[order], found.hashes[order])
        first = np.searchsorted(self.sketch, found.hashes, side="left")
        count = np.searchsorted(self.sketch, found.hashes, side="right") - first
        hit = np.flatnonzero(count)
        repeat = count[hit]
        at = np.repeat(first[hit] - np.cumsum(repeat) + repeat, repeat) + np.arange(repeat.sum())
        # An item's sketch has a hash once, so each entry counts once a text.
        pairs = np.unique(np.stack([np.repeat(found.row[hit], repeat), self.owner[at], at]), axis=1)[:2]
        both, hits = np.unique(pairs, axis=1, return_counts=True)
        rows = []
        for row, item in both[:, hits >= self.needed[both[1]]].T:
            start, end = np.searchsorted(found.row, [row, row + 1])
            share = np.isin(self.sets[item], found.hashes[start:end]).mean()
            if share >= least:
                rows.append((int(row), int(self.item_ids[item]), float(share)))
        return rows


def indexes(items: DataFrame) -> Iterator[ContainmentIndex]:
    """Indexes over all ``items`` (item_id, text), one for each pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, word = bare_words(batch.column("text"))
            found = joined_words(row, word, batch.num_rows, WIDTH)
            width = np.minimum(np.bincount(row, minlength=batch.num_rows), WIDTH)
            cut = np.searchsorted(found.row, np.arange(batch.num_rows + 1))
            sets = [np.unique(found.hashes[a:b]).tobytes() for a, b in zip(cut, cut[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(sets, pa.binary()), pa.array(width, pa.int32())], ["item_id", "hashes", "width"])

    rows = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    sets = rows.mapInArrow(run, "item_id long, hashes binary, width int").where("length(hashes) > 0").dropDuplicates()
    passes = max(1, -(-sets.count() // ITEMS_PER_PASS))
    for k in range(passes):
        share = sets.where(F.pmod(F.xxhash64("item_id", "hashes"), F.lit(passes)) == k) if passes > 1 else sets
        rows = sorted(share.collect(), key=lambda r: r.item_id)
        yield ContainmentIndex.build([(r.item_id, np.frombuffer(r.hashes, np.uint64)) for r in rows], sorted({r.width for r in rows}))


def _searching(index: ContainmentIndex, least: float, use: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch.column("text")):
                part = batch.slice(start, end - start)
                yield use(part, index.search(part.column("text"), least))

    return run


def find_passages(documents: DataFrame, items: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for every document that holds at least
    ``least`` of the distinct word shingles of an item.

    Whole texts are searched. An item of fewer than five words is found where
    a text has just these words in a row, so an item of one common word is found
    in most texts; items and documents without words match nothing. Repeated documents repeat their rows. Other columns
    are ignored.
    """

    def matches(part: pa.RecordBatch, found: list[tuple[int, int, float]]) -> pa.RecordBatch:
        row, item, share = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(share, pa.float64())],
            ["doc_id", "item_id", "containment"],
        )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    passes = [rows.mapInArrow(_searching(x, least, matches), "doc_id long, item_id long, containment double") for x in indexes(items)]
    result = passes[0]
    for more in passes[1:]:
        result = result.unionAll(more)
    return result


def without_passages(documents: DataFrame, items: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """The documents that ``find_passages`` finds nothing in, with all their
    columns."""

    def clean(part: pa.RecordBatch, found: list[tuple[int, int, float]]) -> pa.RecordBatch:
        keep = np.ones(part.num_rows, bool)
        keep[[row for row, _, _ in found]] = False
        return part.filter(pa.array(keep))

    for index in indexes(items):
        documents = documents.mapInArrow(_searching(index, least, clean), documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the corpus that hold benchmark items, with the items."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
