"""Target-distribution sampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import target_sampling
from skyledger.llm.target_sampling import nth_key, resampled


def _runs(text: str | None) -> tuple[int, list[int]]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(x.encode()) % 10000 for x in runs]


def _plain(documents: list[tuple], target: list[str | None]) -> list[tuple]:
    s, t = (Counter(b for text in texts for b in _runs(text)[1]) for texts in ([text for _, text in documents], target))
    every, wanted = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (every + 10000) / ((s[b] + 1) * (wanted + 10000)))) for b in s}
    rows = []
    for doc_id, text in documents:
        words, runs = _runs(text)
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(runs), weight, score, words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: 25 * len(able) // 100])}
    return [(*r[:4], rank.get(r[0])) for r in rows]


def _texts(seed: int, n: int, most: int) -> list[str]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeéßж09", k=draw.randrange(1, 9))) for _ in range(300)]
    return [draw.choice((" ", ", ", "\n")).join(draw.choices(words, k=draw.randrange(most))).title() for _ in range(n)]


@pytest.mark.parametrize("few", [10_000, 5])
def test_equals_the_plain_version(spark, odd_texts, monkeypatch, few):
    monkeypatch.setattr(target_sampling, "FEW", few)
    documents = list(enumerate(_texts(1, 400, 80) + odd_texts + ["Z" * 70_000 + " end"])) + [(None, "no id " * 30)]
    target = _texts(1, 5, 60) + [None, ""]
    docs = spark.createDataFrame([(i, text, 0, "x") for i, text in documents], "doc_id long, text string, score int, rank string")
    found = resampled(docs.repartition(7), spark.createDataFrame([(x,) for x in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_plain(documents, target), key=str)


def test_repeated_rows_and_empty_tables(spark):
    text = "again and again " * 10
    docs = spark.createDataFrame([(1, text)] * 8 + [(2, "short")], "doc_id long, text string")
    nothing = docs.where("false")
    assert sorted(r["rank"] for r in resampled(docs, docs).collect() if r["rank"]) == [1, 2]
    assert resampled(nothing, docs).count() == 0
    assert resampled(docs, nothing).where("rank IS NOT NULL").count() == 2


def test_nth_key_of_many_equal_keys(spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "FEW", 20)
    draw = np.random.default_rng(3)
    keys = [(int(a), int(b)) for a, b in zip(draw.integers(0, 6, 3000), draw.integers(0, 3, 3000))]
    table = spark.createDataFrame(keys, "a long, b long").repartition(5).cache()
    for n in (1, 2, 1499, 2999, 3000):
        assert nth_key(table, n) == sorted(keys)[n - 1]
