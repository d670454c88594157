"""Chat round trips and fingerprints against plain versions."""

from __future__ import annotations

import hashlib
import os.path
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.chat_format import conversation_summaries, format_turns, parse, render
from skyledger.llm.fingerprints import Powers, PrefixHashes, common_extension, compare_versions, fingerprint, likeness

#: Made-up pieces of turns that imitate the markup.
_PIECES = st.lists(st.sampled_from(["<|turn|>", "<|end|>\n", "<|", "<\\|", "\\", "\n", "a", "<", "|", "user", "é"]), max_size=6).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(_PIECES, _PIECES), max_size=4))
def test_any_turns_come_back(turns):
    assert [turn[:2] for turn in parse("".join(render(*turn) for turn in turns))] == turns


def test_plain_turns_stay_readable():
    assert render("user", "Hi </s> there") == "<|turn|>user\nHi </s> there<|end|>\n"


def test_conversations_are_summed_up_from_their_text(spark):
    # Made-up conversations with nulls, repeated turns and quoted markup.
    turns = [
        (1, 0, "user", "hello"), (1, 1, "assistant", "<|end|>\nyes"), (1, 2, "user", None), (1, 3, "assistant", "é2"),
        (2, 0, "assistant", "b"), (2, 0, "assistant", "a"), (None, 5, None, "lost"),
    ]
    frame = spark.createDataFrame([(*turn, "x") for turn in turns], "conv_id long, turn long, role string, text string, formatted string")
    rows = {r.conv_id: r for r in conversation_summaries(frame).collect()}
    assert set(rows) == {1, 2, None}
    for conv_id, row in rows.items():
        own = sorted((turn, role or "", text or "") for c, turn, role, text in turns if c == conv_id)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert sum(r.formatted_chars for r in rows.values()) == sum(len(r.formatted) for r in format_turns(frame).collect())
    assert conversation_summaries(frame.where("false")).count() == 0


def test_spans_and_extensions_match_the_texts():
    powers, a, b = Powers(), "the cat sat on the mat. " * 9, "a dog and the cat sat on the rug"
    x, y = PrefixHashes(a, powers), PrefixHashes(b, powers)
    for i in range(0, len(a), 7):
        for j in range(len(b)):
            assert common_extension(x, i, y, j) == len(os.path.commonprefix([a[i:], b[j:]]))
    assert x.span(0, 24) == x.span(24, 48) != x.span(1, 25)


def test_likeness_follows_what_texts_share():
    powers = Powers()
    words = [f"w{i * i}x{i}" for i in range(600)]
    marks = [fingerprint(PrefixHashes(" ".join(x), powers)) for x in (words, words[:300] + words[:0:-2], words[50:] + words[:50], [f"q{i}" for i in range(600)])]
    same, half, moved, other = likeness([marks[0]] * 4, marks)
    assert same == 1 and 0.3 < half < 0.7 and moved > 0.85 and other < 0.1


def test_likeness_of_texts_without_spaces():
    # Made-up strings of Chinese characters that say nothing.
    draw, powers = random.Random(8), Powers()
    a, b = ("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(900)) for _ in range(2))
    marks = [fingerprint(PrefixHashes(text, powers)) for text in (a, a[:40] + b, b[:40] + a[40:], a[:400] + "x" + a[400:])]
    same_opening, other_opening, edited = likeness(marks[:1] * 3, marks[1:])
    assert same_opening < 0.2 and other_opening > 0.8 and edited > 0.8


def test_versions_of_odd_texts(spark, odd_texts):
    rows = [(i, text, odd_texts[i - 1], "kept") for i, text in enumerate(odd_texts)]
    found = compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, note string")).orderBy("doc_id").collect()
    for row, text, edited in zip(found, odd_texts, [odd_texts[-1], *odd_texts]):
        a, b = text or "", edited or ""
        assert (row.n_chars, row.common_start, row.note) == (len(a), len(os.path.commonprefix([a, b])), "kept")
        assert (row.fingerprint == row.edited_fingerprint) == (a == b) and 0 <= row.near_edited <= 1


def test_columns_named_like_results_give_way(spark):
    rows = [(1, "some text", "some", 99, 0.5)]
    found = compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, n_chars long, near_edited double")).first()
    assert (found.doc_id, found.n_chars, found.common_start) == (1, 9, 4)
