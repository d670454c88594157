"""Conversations as marked-up training text that parses back exactly.

A turn is written as

    <|turn|>role
    text<|end|>

A text may hold such markers itself. Every turn is therefore parsed again as
soon as it is written; if the parser doesn't recover the same role and text,
markers inside them are escaped with a backslash, which the parser takes away,
and the turn is checked once more. Turns without conflicts stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
_TURN = re.compile(r"<\|turn\|>((?:(?!<\|)[^\n])*)\n((?:[^<]|<(?!\|))*+)<\|end\|>\n")
_MARKER = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


class NotParsable(ValueError):
    """Text that doesn't follow the grammar of formatted conversations."""


def _escape(content: str) -> str:
    return _MARKER.sub(r"<\\\1|", content)


def _unescape(content: str) -> str:
    return _ESCAPED.sub(r"<\1|", content)


def _role_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], line)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; the text lies at start:end of
    ``formatted``, where it may be escaped."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise NotParsable(f"no turn at character {at}")
        turns.append((_role_of(_unescape(found[1])), _unescape(found[2]), found.start(2), found.end(2)))
        at = found.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn, escaped only if it wouldn't parse back to the same turn."""
    line, body = _role_line(role), text
    while True:
        formatted = f"{OPEN}{line}\n{body}{CLOSE}"
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except NotParsable:
            pass
        line, body = _escape(line), _escape(body)


def _render_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
        formatted = [render(role or "", text or "") for role, text in zip(roles, texts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(formatted, pa.string())], ["conv_id", "turn", "formatted"]
        )


def format_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted) for every turn; the text of a conversation is
    its turns in order, with nothing between.

    Needs conv_id, turn, role and text; other columns are ignored. A null role
    or text counts as empty. Every row gives a row, repeated ones included.
    """
    columns = F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"
    return conversations.select(*columns).mapInArrow(_render_turns, "conv_id long, turn long, formatted string")


class _Conversation:
    """What has been read back of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.turns_digest, self.loss_digest = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str) -> None:
        for role, text, _start, _end in parse(formatted):
            self.turns += 1
            self.turns_digest.update(f"{role}\n{text}\n".encode())
            if role == LEARNED_ROLE:
                self.loss_chars += len(text)
                self.loss_digest.update(text.encode())
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.turns_digest.hexdigest(), self.loss_chars, self.loss_digest.hexdigest(), self.formatted_chars


SUMMARY_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in SUMMARY_SCHEMA.split(", ")]
    types = [pa.int64() if column.endswith(" long") else pa.string() for column in SUMMARY_SCHEMA.split(", ")]

    def summary(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), types)], names)

    current, done = None, []
    for batch in batches:
        for conv_id, formatted in zip(batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist()):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Conversation(conv_id)
            current.read(formatted)
        if done:
            yield summary(done)
            done = []
    if current is not None:
        yield summary([current.row()])


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and sum up each: turns, a digest of roles
    and texts, and length and digest of the text to learn (the assistant's).

    The turns of a conversation stream past in order, one at a time, so its
    length doesn't matter for memory. Turns with equal numbers are taken in
    the order of their text. Turns without a conv_id make one conversation.
    """
    together = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return together.select("conv_id", "formatted").mapInArrow(_read_back, SUMMARY_SCHEMA)


def conversation_summaries(conversations: DataFrame) -> DataFrame:
    """Format conversations, and sum up what their formatted text holds."""
    return read_back(format_turns(conversations))
