"""Texts that share most of their word n-grams, found without missing any.

A text is the set of its shingles. Two sets with a Jaccard similarity of 0.8
or more differ in few shingles for their size. The space of all shingles is
cut into more parts than that, so the sets must agree on one whole part at
least; each part a set has shingles in gives a signature, and similar sets
share one. How many parts are needed depends on size, so sets are compared
within bands of similar size, each also with the next band.

Parts in which a set has no shingle say nothing. A set with too many of them
is cut a second time in another way, and so on until enough parts are filled;
of two such sets, the one that needs fewer cuts vouches for the pair.

Sets that share signatures aren't expanded into pairs. Each is first compared
with the nearest of its groups' leads, which links most of them. Sets that are
still apart are then held against each other by their parity maps. Of two
groups, only the closest sets become a pair at first, which mostly links them;
all pairs that may be similar are tested between groups still apart after that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.id_filter import maybe_in
from skyledger.llm.scratch import Scratch
from skyledger.llm.shingles import blocks, joined_words, mix, runs, text_bytes
from skyledger.sources.tables import read_table

WIDTH = 5
#: Sets that a task holds while others stream past them, and how many of these at most.
FIRST_SETS, LATER_SETS = 1024, 1 << 14
#: Signatures are grouped in cells, one for so many shingles of the corpus. A
#: task packs so many signatures at a time, and groups so many of a cell at most. Of
#: a signature, so many leading bytes are kept; a chance match only costs a comparison.
CELL_SHINGLES, HELD_SIGNATURES, MOST_IN_CELL, SIGNATURE_BYTES = 1 << 17, 1 << 19, 1 << 22, 6

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.ones(256, np.uint8)
_WORD[[9, 10, 11, 12, 13, 32]] = 0


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles of a block of texts, in order.
    Words are runs between ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle has one shingle of all of them."""
    data, offsets = text_bytes(texts)
    row, _kind, word = runs(_LOWER[data], offsets, _WORD)
    found = joined_words(row, word, len(texts), WIDTH)
    row, hashes = found.row, found.hashes
    cuts = np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
    for start, end in zip(cuts, cuts[1:]):
        hashes[start:end].sort()
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def most_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many shingles similar sets of these sizes can differ at most."""
    return (a + b) // 9


@lru_cache(maxsize=1)
def size_bands() -> tuple[np.ndarray, np.ndarray]:
    """(largest size, number of parts) of every band. A set's similar sets are
    in its own band or one beside it."""
    tops = [0]
    while tops[-1] < 1 << 40:
        tops.append((tops[-1] + 1) * 5 // 4)
    top = np.array(tops[1:], np.int64)
    apart = most_apart(top, top)
    return top, apart + 1 + np.where(apart, np.maximum(1, apart // 10), 0)


def signatures(row: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) of the sets given by (row, hash)."""
    size = np.bincount(row, minlength=texts)
    top, parts = size_bands()
    own = np.searchsorted(top, size)
    out_row, out = [], []
    for step in (0, 1):
        band = own + step
        count, largest = parts[band], top[band]
        spare = count - 1 - most_apart(size, np.minimum(size * 5 // 4, largest))
        open_, cut = size > 0, 0
        while open_.any():
            start = np.concatenate([[0], np.cumsum(np.where(open_, count, 0))])
            some = open_[row]
            r, h = row[some], hashes[some]
            key = mix(band.astype(np.uint64) << np.uint64(20) | np.uint64(cut))
            h = mix(h ^ key[r])
            at = start[r] + ((h >> np.uint64(32)) * count[r].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            content = np.zeros(start[-1], np.uint64)
            np.add.at(content, at, mix(h))
            filled = np.bincount(at, minlength=start[-1]) > 0
            of = np.repeat(np.arange(texts), np.diff(start))
            part = (np.arange(start[-1]) - start[of]).astype(np.uint64)
            out_row.append(of[filled])
            out.append(mix(content[filled] + mix(key[of[filled]] ^ part[filled])))
            empty = np.bincount(of, ~filled, minlength=texts)
            open_, cut = open_ & (empty > spare), cut + 1
    return np.concatenate(out_row), np.concatenate(out)


def _set_keys(row: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """A hash of each whole set; the same for texts with the same shingles."""
    total = np.zeros(texts, np.uint64)
    np.add.at(total, row, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
    return mix(total).view(np.int64)


def parity_maps(row: np.ndarray, hashes: np.ndarray, size: np.ndarray) -> pa.ListArray:
    """A bit map of each set; every shingle turns one bit over. Maps have two to
    four bits for each shingle, a power of two and 64 at least, so that also long
    texts that have little in common show it. Of two maps, the longer one can be
    folded to the length of the other."""
    words = 1 << np.ceil(np.log2(np.maximum(size, 32) / 32)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(words)])
    bit = ends[row] * 64 + (mix(hashes) % (words[row] * 64).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(bit, minlength=ends[-1] * 64) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.packbits(odd, bitorder="little").view(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text -> doc_id, size and key of the set, parity map."""
    for batch in batches:
        for start, end in blocks(batch.column("text")):
            part = batch.slice(start, end - start)
            row, hashes = shingle_sets(part.column("text"))
            size = np.bincount(row, minlength=len(part))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size), pa.array(_set_keys(row, hashes, len(part)), mask=size == 0), parity_maps(row, hashes, size)],
                ["doc_id", "size", "key", "parity"],
            )


def _packed(signature: np.ndarray, key: np.ndarray, cells: int) -> pa.RecordBatch:
    """(cell, sets) of signatures and the sets' keys. Cells are ranges of
    signatures. Those of one cell are in order and stored byte by byte, since
    their leading bytes are nearly the same and compress well; their last bytes
    are left out."""
    order = np.argsort(signature)
    signature, key = signature[order], key[order]
    cell = ((signature >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])[: len(cell)])
    ends = [*starts[1:].tolist(), len(cell)]
    columns = signature.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :SIGNATURE_BYTES]
    sets = [columns[i:j].T.tobytes() + key[i:j].tobytes() for i, j in zip(starts.tolist(), ends)]
    return pa.RecordBatch.from_arrays([pa.array(cell[starts]), pa.array(sets, pa.binary())], ["cell", "sets"])


def _unpacked(sets: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(sets) // (SIGNATURE_BYTES + 8)
    columns = np.zeros((n, 8), np.uint8)
    columns[:, :SIGNATURE_BYTES] = np.frombuffer(sets, np.uint8, SIGNATURE_BYTES * n).reshape(-1, n).T
    return columns.view(">u8").ravel().astype(np.uint64), np.frombuffer(sets, np.int64, n, SIGNATURE_BYTES * n)


def _sign(cells: int):
    """text -> packed signatures. A task signs copies once, as far as it remembers them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held, rows = [], 0
        for batch in batches:
            for start, end in blocks(batch.column("text")):
                part = batch.column("text").slice(start, end - start)
                row, hashes = shingle_sets(part)
                keys = _set_keys(row, hashes, len(part))
                first = np.zeros(len(part), bool)
                for i, key in enumerate(keys.tolist()):
                    if key not in seen:
                        first[i] = True
                        seen.add(key)
                if len(seen) > 1_000_000:
                    seen.clear()
                of, signed = signatures(row[first[row]], hashes[first[row]], len(part))
                held.append((signed, keys[of]))
                rows += len(of)
                if rows >= HELD_SIGNATURES:
                    yield _packed(*map(np.concatenate, zip(*held)), cells)
                    held, rows = [], 0
        if rows:
            yield _packed(*map(np.concatenate, zip(*held)), cells)

    return run


def _keyed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in blocks(batch.column("text")):
            part = batch.column("text").slice(start, end - start)
            row, hashes = shingle_sets(part)
            yield pa.RecordBatch.from_arrays([pa.array(_set_keys(row, hashes, len(part))), part], ["key", "text"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """a, b, text_a, text_b -> the pairs (a, b) that are similar."""
    for batch in batches:
        for start, end in blocks(batch.column("text_b"), 1 << 19):
            part = batch.slice(start, end - start)
            heads, at = np.unique(part.column("a").to_numpy(), return_index=True)
            row_a, of_a = shingle_sets(part.column("text_a").take(pa.array(at)))
            row_b, of_b = shingle_sets(part.column("text_b"))
            cut_a, cut_b = np.searchsorted(row_a, np.arange(len(heads) + 1)), np.searchsorted(row_b, np.arange(len(part) + 1))
            good = []
            for i, head in enumerate(np.searchsorted(heads, part.column("a").to_numpy())):
                a, b = of_a[cut_a[head] : cut_a[head + 1]], of_b[cut_b[i] : cut_b[i + 1]]
                found = np.searchsorted(a, b)
                both = int((a[np.minimum(found, len(a) - 1)] == b).sum()) if len(a) else 0
                good.append(100 * both >= 80 * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(good, pa.bool_()))


def _least_apart(a: str, b: str) -> Column:
    """In how many shingles two sets of similar size (structs of size and
    parity) differ at least. A parity map changes in one bit at most for each
    of these."""
    maps = [F.col(f"{x}.parity") for x in (a, b)]
    words = F.least(*map(F.size, maps))

    def folded(at: Column) -> list[Column]:
        return [F.get(x, at).bitwiseXOR(F.coalesce(F.get(x, at + words), F.lit(0))) for x in maps]

    def add(total: Column, at: Column) -> Column:
        one, other = folded(at)
        return total + F.bit_count(one.bitwiseXOR(other))

    return F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), add)


def _may_link(a: str, b: str) -> Column:
    sizes = [F.col(f"{x}.size") for x in (a, b)]
    return (F.least(*sizes) * 5 >= F.greatest(*sizes) * 4) & (_least_apart(a, b) * 9 <= sizes[0] + sizes[1])


def _buckets(signature: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
    """(bucket, key) of the signatures that several sets share. The two
    smallest sets of a signature name its bucket, so most signatures of the
    same similar sets come together in one."""
    order = np.lexsort((key, signature))
    signature, key = signature[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])
    signature, key = signature[new], key[new]
    first = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
    sizes = np.diff(np.append(first, len(key)))
    first, some = first[sizes > 1], np.repeat(sizes > 1, sizes)
    bucket = mix(mix(key[first].view(np.uint64)) ^ key[first + 1].view(np.uint64)).view(np.int64)
    pairs = np.unique(np.stack([np.repeat(bucket, sizes[sizes > 1]), key[some]]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["bucket", "key"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed signatures in order of their cells -> bucket, key. In a cell too
    large to hold, each signature is a bucket of its own."""
    now, held, rows = None, [], 0
    for batch in batches:
        for cell, sets in zip(batch.column("cell").to_pylist(), batch.column("sets")):
            if cell != now:
                if held:
                    yield _buckets(*map(np.concatenate, zip(*held)))
                now, held, rows = cell, [], 0
            held.append(_unpacked(sets.as_py()))
            rows += len(held[-1][0])
            if rows > MOST_IN_CELL:
                for signature, key in held:
                    yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(key)], ["bucket", "key"])
                held = []
    if held:
        yield _buckets(*map(np.concatenate, zip(*held)))


def shared_signatures(documents: DataFrame, shingles: int) -> DataFrame:
    """(bucket, key): the sets that share a signature with another set.
    ``shingles`` is about the number of shingles of all documents."""
    cells = shingles // CELL_SHINGLES + 1
    signed = documents.select("text").mapInArrow(_sign(cells), "cell long, sets binary")
    together = signed.repartition("cell").sortWithinPartitions("cell")
    return together.mapInArrow(_shared, "bucket long, key long").distinct()


def lead_pairs(buckets: DataFrame) -> DataFrame:
    """(a, b): every set b of ``buckets`` (bucket, key) with the leads a of its
    buckets."""
    leads = buckets.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("key").alias("order"), "key")).alias("lead"))
    apart = buckets.join(leads, "bucket").where("key != lead.key")
    return apart.select(F.col("lead.key").alias("a"), F.col("key").alias("b")).distinct()


def _nearest(found: np.ndarray) -> np.ndarray:
    """Of the pairs (low, high, apart, a, b) between two groups, the closest."""
    found = found[:, np.lexsort(found[::-1])]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    return found[:, new]


def _by_length(sets: pa.RecordBatch) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """The keys, roots, sizes and parity maps of sets, for each length of map."""
    key, root, size = (sets.column(name).to_numpy() for name in ("key", "root", "size"))
    parity = sets.column("parity")
    words, starts = parity.flatten().to_numpy().view(np.uint64), parity.offsets.to_numpy()
    lengths, starts = np.diff(starts), starts[:-1] - starts[0]
    for length in np.unique(lengths).tolist():
        of = np.flatnonzero(lengths == length)
        yield length, (key[of], root[of], size[of], words[starts[of][:, None] + np.arange(length)])


def _folded(maps: np.ndarray, length: int) -> np.ndarray:
    return np.bitwise_xor.reduce(maps.reshape(len(maps), -1, length), axis=1)


def _may_be_similar(first: tuple[np.ndarray, ...], later: tuple[np.ndarray, ...]) -> Iterator[np.ndarray]:
    """(low, high, apart, a, b) of sets in different groups that may be similar."""
    length = min(first[3].shape[1], later[3].shape[1])
    keys, roots, sizes, maps = *first[:3], _folded(first[3], length)
    step = max(1, (1 << 21) // (len(keys) * length))
    for at in range(0, len(later[0]), step):
        k, r, n, m = (column[at : at + step] for column in later)
        apart = np.bitwise_count(maps[:, None] ^ _folded(m, length)).sum(axis=2, dtype=np.int64)
        near = (5 * sizes[:, None] >= 4 * n) & (5 * n >= 4 * sizes[:, None])
        i, j = np.nonzero(near & (apart * 9 <= sizes[:, None] + n) & (roots[:, None] != r))
        ends = [np.sort([x[i], y[j]], axis=0) for x, y in ((roots, r), (keys, k))]
        yield np.stack([*ends[0], apart[i, j], *ends[1]])


def _close(nearest: bool):
    """cell, later, key, root, size, parity in order of the first two -> (low,
    high, apart, a, b): in each cell, every later set that may be similar to
    one of the first sets and isn't linked to it, with the groups of both; or
    only the nearest of each two groups. Later sets stream past the first ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, first = None, {}
        for batch in batches:
            cell, later = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            edges = np.flatnonzero((cell[1:] != cell[:-1]) | (later[1:] != later[:-1])) + 1
            found = [np.zeros((5, 0), np.int64)]
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)] if len(batch) else []):
                if cell[start] != now:
                    now, first = cell[start], {}
                for length, part in _by_length(batch.slice(start, end - start)):
                    if not later[start]:
                        first.setdefault(length, []).append(part)
                        continue
                    for other in {length // 2, length, length * 2} & first.keys():
                        if len(first[other]) > 1:
                            first[other] = [tuple(map(np.concatenate, zip(*first[other])))]
                        for pairs in _may_be_similar(first[other][0], part):
                            found.append(_nearest(pairs) if nearest else pairs)
            pairs = np.concatenate(found, axis=1)
            pairs = _nearest(pairs) if nearest else np.unique(pairs, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in pairs], ["low", "high", "apart", "a", "b"])

    return run


def apart_pairs(open_: DataFrame, sets: DataFrame, nearest: bool) -> DataFrame:
    """(a, b): all sets that share a bucket of ``open_`` (bucket, key, root),
    aren't linked yet and may be similar; with ``nearest``, only those of each
    two groups that differ least. Sets of a bucket's largest group aren't held
    against each other. Large buckets are dealt to many tasks in cells."""
    groups = open_.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
    groups = groups.agg(F.sum("n").alias("all"), F.max(F.struct("n", "root")).alias("main"))
    shares = groups.select(
        "bucket",
        F.col("main.root").alias("main"),
        F.ceil((F.col("all") - F.col("main.n")) / FIRST_SETS).cast("int").alias("firsts"),
        F.ceil(F.col("all") / LATER_SETS).cast("int").alias("laters"),
    )
    known = open_.join(shares, "bucket").join(sets.select("key", "size", "parity"), "key")

    def dealt(rows: DataFrame, own: str, other: str, later: bool) -> DataFrame:
        """Each row in one share of its own kind, with every share of the other."""
        rows = rows.withColumn(own, F.pmod(F.xxhash64("key"), F.col(own)).cast("int"))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.select(F.xxhash64("bucket", "firsts", "laters").alias("cell"), F.lit(later).alias("later"), "key", "root", "size", "parity")

    cells = dealt(known.where("root != main"), "firsts", "laters", False).unionAll(dealt(known, "laters", "firsts", True))
    cells = cells.repartition("cell").sortWithinPartitions("cell", "later")
    pairs = cells.mapInArrow(_close(nearest), "low long, high long, apart long, a long, b long")
    if nearest:
        return pairs.groupBy("low", "high").agg(F.min(F.struct("apart", "a", "b")).alias("pair")).select("pair.a", "pair.b")
    return pairs.select("a", "b").distinct()


def _still_open(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """(bucket, key, root) of the buckets whose sets are in several groups."""
    placed = buckets.join(roots.withColumnRenamed("node", "key"), "key", "left").select("bucket", "key", F.coalesce("root", "key").alias("root"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return placed.join(mixed, "bucket", "left_semi")


def _links(pairs: DataFrame, documents: DataFrame, sets: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar. Only texts of pairs are fetched."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    ids = sets.join(wanted, "key", "left_semi").select("doc_id")
    texts = documents.where(maybe_in(ids, "doc_id")).select("text").mapInArrow(_keyed_texts, "key long, text string")
    texts = texts.join(wanted, "key", "left_semi").dropDuplicates(["key"])
    with_b = pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    return scratch.store(both.select("a", "b", "text_a", "text_b").mapInArrow(_linked, "a long, b long"), f"{name}_links")


def _groups(links: list[DataFrame], scratch: Scratch, name: str) -> DataFrame:
    """(node, root) of all sets linked so far."""
    every = reduce(DataFrame.unionAll, links)
    return scratch.store(connected_components(every, scratch, f"{name}_groups"), f"{name}_roots")


def linked_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document. Two documents are
    linked when their sets of 5-word shingles have a Jaccard similarity of 0.8
    or more; component_id is the smallest doc_id reachable by links.

    ``documents`` needs doc_id and text; other columns are ignored. A null or
    blank text has no shingles and is linked with nothing. Rows are kept as
    they are, also those that repeat a doc_id or have none; an id of null never
    names a component unless all its documents have none. Whole sets are told
    apart by hashes of 64 bits. An empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    with Scratch(documents.sparkSession, "ngram_links") as scratch:
        described = documents.mapInArrow(_describe, "doc_id long, size long, key long, parity array<long>")
        described = scratch.store(described, "described", keep=True)
        shingles = described.agg(F.sum("size")).first()[0] or 0
        buckets = scratch.store(shared_signatures(documents, shingles), "buckets")
        sets = described.join(buckets.select("key").distinct(), "key", "left_semi").groupBy("key")
        sets = scratch.store(sets.agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("parity").alias("parity")), "sets")
        sized = [sets.select(F.col("key").alias(x), F.struct("size", "parity").alias(f"set_{x}")) for x in "ab"]
        pairs = lead_pairs(buckets).join(sized[0], "a").join(sized[1], "b").where(_may_link("set_a", "set_b"))
        nearest = F.min(F.struct(_least_apart("set_a", "set_b").alias("apart"), "a")).alias("lead")
        pairs = scratch.store(pairs.groupBy("b").agg(nearest).select("lead.a", "b"), "lead_pairs")
        links = [_links(pairs, documents, sets, scratch, "lead")]
        roots = _groups(links, scratch, "lead")
        open_ = scratch.store(_still_open(buckets, roots), "open")
        closest = scratch.store(apart_pairs(open_, sets, nearest=True), "closest")
        links.append(_links(closest, documents, sets, scratch, "closest"))
        roots = _groups(links, scratch, "closest")
        open_ = scratch.store(_still_open(open_.select("bucket", "key"), roots), "still_open")
        rest = apart_pairs(open_, sets, nearest=False).join(closest, ["a", "b"], "left_anti")
        links.append(_links(scratch.store(rest, "others"), documents, sets, scratch, "others"))
        roots = _groups(links, scratch, "all")
        lowest = described.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("lowest"))
        lowest = lowest.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
        components = lowest.groupBy("root").agg(F.min("lowest").alias("component_id"))
        named = scratch.store(lowest.select("key", "root").join(components, "root").select("key", "component_id"), "named", keep=True)
    return described.select("doc_id", F.col("size").alias("n_shingles"), "key").join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with its component of similar texts."""
    return linked_documents(read_table(spark, folder, "documents"))
