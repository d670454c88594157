"""Near copies and benchmark passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from corpus_pipeline import keep_one_copy
from skyledger.llm.decontamination import find_passages, without_passages
from skyledger.llm.near_copies import near_copies, probability_jaccard, signatures
from skyledger.llm.shingles import shingles, weighted


def _prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def _edited(words: list[str], seed: int, changes: int) -> str:
    draw, words = random.Random(seed), list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def _weights(text: str) -> tuple[np.ndarray, np.ndarray]:
    return weighted(shingles(pa.array([text])))[1:]


def _plain_probability_jaccard(a: dict, b: dict) -> float:
    keys = a.keys() | b.keys()
    return sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in keys) for d in a.keys() & b.keys())


def test_similarity_is_exact_and_signatures_estimate_it():
    base = _prose(1, 200) + ["again and again and again"] * 20
    a, b = _weights(" ".join(base)), _weights(_edited(base, 2, 12))
    exact = probability_jaccard(a, b)
    assert abs(exact - _plain_probability_jaccard(dict(zip(*map(np.ndarray.tolist, a))), dict(zip(*map(np.ndarray.tolist, b))))) < 1e-9
    row = np.repeat([0, 1], [len(a[0]), len(b[0])])
    signed = signatures(row, np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), 2, slots=4096)
    assert abs((signed[0] == signed[1]).mean() - exact) < 0.03


def test_classes_are_the_components_of_similar_texts(spark):
    texts = [None, "", "short", "short", "Short", "other words"]
    for group in range(6):
        base = _prose(group, 120)
        texts += [_edited(base, 100 * group + i, i % 6) for i in range(12)]
    sets = [_weights(text or "") for text in texts]
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or (len(sets[i][0]) and len(sets[j][0]) and probability_jaccard(sets[i], sets[j]) >= 0.8):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    rows = [(i, text, 0, 0) for i, text in enumerate(texts)] + [(7, texts[7], 0, 0), (None, "no id", 0, 0)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string, bands int, root int")).collect()
    assert sorted((r.doc_id, r.class_id) for r in found) == [(i, root(i)) for i in range(len(texts))]


def test_a_document_with_two_texts_is_linked_by_both(spark):
    one, other = " ".join(_prose(1, 60)), " ".join(_prose(2, 60))
    rows = [(4, one), (4, other), (4, other), (5, f"{one} more"), (6, f"{other} more"), (7, "alone"), (8, "alone"), (3, "by itself")]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(3, 3), (4, 4), (5, 4), (6, 4), (7, 7), (8, 7)]


def test_no_documents_have_no_classes(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_class_is_kept_whatever_the_ids(spark):
    a, b, c, d, e = (" ".join(_prose(200 + i, 60)) for i in range(5))
    rows = [(5, a), (5, a), (5, a), (3, f"{a} more"), (7, b), (7, c), (2, c), (None, d), (None, d), (None, e), (9, e), (None, None), (1, "")]
    docs = spark.createDataFrame([(text, i, "kept") for i, text in rows], "text string, doc_id long, row string")
    kept = keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(f"{a} more", 3, "kept"), (b, 7, "kept"), (c, 2, "kept"), (d, None, "kept"), (e, 9, "kept"), ("", 1, "kept")]
    assert sorted(map(tuple, kept.collect())) == sorted(want)


def test_passages_match_brute_force(spark):
    items = [(i, " ".join(_prose(50 + i, n))) for i, n in enumerate((6, 12, 40, 90, 300, 3))] + [(90, ""), (91, None), (None, "x y z")]
    documents = [(0, None), (1, ""), (2, items[5][1]), (3, " ".join(_prose(9, 4000)))]
    for i, (_, text) in enumerate(items[:5]):
        for cut in (1.0, 0.9, 0.7):
            words = text.upper().split()
            documents.append((10 * i + int(cut * 10), " ".join(_prose(i, 3000) + words[: int(len(words) * cut)] + _prose(i + 70, 50))))

    def plain(text: str | None) -> set:
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    want = {
        (d, i) for d, text in documents for i, item in items if i is not None and plain(item) and len(plain(item) & plain(text)) / len(plain(item)) >= 0.8
    }
    docs = spark.createDataFrame([(d, text, "kept") for d, text in documents], "doc_id long, text string, item_id string")
    given = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_passages(docs, given).collect()} == want
    clean = without_passages(docs, given)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {d for d, _ in documents} - {d for d, _ in want}
    assert find_passages(docs, given.where("false")).count() == 0 and without_passages(docs, given.where("false")).count() == len(documents)


def test_passages_in_quotes_and_short_ones_are_found(spark):
    long, five = " ".join(_prose(31, 12)), " ".join(_prose(32, 5))
    items = spark.createDataFrame([(0, long), (1, f"{five}?"), (2, "one fine day"), (3, "(Really!)"), (4, "a - b")], "item_id long, text string")
    texts = [
        f"They asked: \u201c{long}\u201d, and left", f"see [{five}].", "It was *one fine day*, then", "one fine new day", "one fine", "not really",
        "a b", "so a - b.", f"<{long}> `{five}`", "unreal", f"{five[:-1]}",
    ]
    found = find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2), (5, 3), (7, 4), (8, 0), (8, 1)]
