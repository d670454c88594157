"""The n-gram join against all pairs, and its signatures on sets of every size."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from skyledger.llm import ngram_links
from skyledger.llm.ngram_links import linked_documents, signatures


def _shingles(text: str | None) -> set:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        lower = lower.replace(blank, " ")
    words = [w for w in lower.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows: list[tuple]) -> list[tuple]:
    sets = [_shingles(text) for _, text in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [a if x == b else x for x in root]
    lowest = {r: min((d for (d, _), x in zip(rows, root) if x == r and d is not None), default=None) for r in root}
    return [(d, len(s), lowest[r]) for (d, _), s, r in zip(rows, sets, root)]


def test_components_equal_those_of_all_pairs(spark, odd_texts):
    draw = random.Random(4)
    texts = list(odd_texts) + ["Ä Ö Ü b c d", "ä ö ü b c d", "a b c", "a b c"]
    for size in (5, 6, 9, 12, 30, 60, 200, 900):
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(size + 4)]
        for _ in range(10):  # edits at one end leave similarities around the threshold
            n = draw.randrange(size // 4 + 2)
            texts.append(" ".join(words[n:] if draw.random() < 0.5 else [*words, *(f"n{draw.random()}" for _ in range(n))]))
    passage = ["common"] + [f"p{i}" for i in range(60)]
    texts += [" ".join(passage + [f"{i}x{k}" for k in range(20)]) for i in range(40)]
    rows = [(1000 - i, text) for i, text in enumerate(texts)] + [(5, texts[-1]), (5, "repeated id"), (None, "no id"), (None, texts[-2])]
    table = spark.createDataFrame([(d, text, 0, 0) for d, text in rows], "doc_id long, text string, key int, size int")
    found = linked_documents(table.repartition(5))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_components(rows), key=str)
    assert linked_documents(table.where("false")).count() == 0


def test_similar_sets_always_share_a_signature():
    draw = np.random.default_rng(6)
    for size in [*range(1, 60), 100, 137, 500, 2500] * 4:
        common = draw.integers(0, 1 << 63, size).astype(np.uint64)
        spare = size // 4  # intersection / union = size / (size + spare)
        cut = draw.integers(0, spare + 1)
        extra = draw.integers(0, 1 << 63, spare).astype(np.uint64)
        a, b = np.concatenate([common, extra[:cut]]), np.concatenate([common, extra[cut:]])
        row, signed = signatures(np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]), 2)
        assert set(signed[row == 0].tolist()) & set(signed[row == 1].tolist()), size


def test_sets_of_a_signature_come_together_from_several_packs(monkeypatch):
    draw = np.random.default_rng(8)
    signature = np.concatenate([draw.integers(0, 1 << 64, 300, np.uint64, endpoint=False), [np.uint64(7)] * 3])
    signature = np.concatenate([signature, signature[:40]])
    key = np.arange(len(signature)) - 50
    sets_of = {s: set(key[signature == s].tolist()) for s in signature.tolist()}
    packs = [ngram_links._packed(signature[i::3], key[i::3], 4) for i in range(3)]
    rows = sorted((row for pack in packs for row in pack.to_pylist()), key=lambda row: row["cell"])
    together = [pa.RecordBatch.from_pylist(rows[i : i + 2]) for i in range(0, len(rows), 2)]
    for most in (ngram_links.MOST_IN_CELL, 60):  # the second is too small to hold a cell
        monkeypatch.setattr(ngram_links, "MOST_IN_CELL", most)
        buckets: dict = {}
        for batch in ngram_links._shared(iter(together)):
            for row in batch.to_pylist():
                buckets.setdefault(row["bucket"], set()).add(row["key"])
        found = {frozenset(keys) for keys in buckets.values() if len(keys) > 1}
        assert found == {frozenset(keys) for keys in sets_of.values() if len(keys) > 1}


def test_long_texts_with_little_in_common_are_told_apart_by_their_maps():
    draw = random.Random(9)
    shared = [f"s{i}" for i in range(200)]
    texts = [" ".join(shared + [f"{i}w{draw.random()}" for _ in range(size)]) for i, size in enumerate([4000, 4100, 3000, 7000])]
    texts.append(" ".join(texts[0].split()[:-300]))
    documents = pa.RecordBatch.from_pydict({"doc_id": range(5), "text": texts})
    sets = pa.Table.from_batches(ngram_links._describe(iter([documents]))).combine_chunks()
    columns = {name: sets.column(name).combine_chunks() for name in ("key", "size", "parity")}
    cells = [
        pa.RecordBatch.from_arrays(
            [pa.array([0] * 5), pa.array([later] * 5), columns["key"], columns["key"], columns["size"], columns["parity"]],
            ["cell", "later", "key", "root", "size", "parity"],
        )
        for later in (False, True)
    ]
    found = pa.Table.from_batches(ngram_links._close(False)(iter(cells)))
    keys = columns["key"].to_pylist()
    assert {frozenset((row["a"], row["b"])) for row in found.to_pylist()} == {frozenset((keys[0], keys[4]))}
