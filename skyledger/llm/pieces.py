"""Texts cut where every tokenizer used here starts a new token.

A space between two characters that aren't white space always starts a token,
so the parts between such spaces can be tokenized apart. Words recur, which
makes it worth keeping the result of each part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any


def _loose(part: str) -> bool:
    """Whether white space (or its visible stand-in) touches the cut."""
    return not part or part[0].isspace() or part[-1].isspace() or part[0] == "▁" or part[-1] == "▁"


def split_at_spaces(text: str) -> list[str]:
    """Parts that tokenize apart; joined by single spaces they are the text."""
    parts: list[str] = []
    glue = True
    for part in text.split(" "):
        loose = _loose(part)
        if parts and (glue or loose):
            parts[-1] = f"{parts[-1]} {part}"
        else:
            parts.append(part)
        glue = loose
    return parts


class PieceTable:
    """Results of ``compute`` for the parts of texts, kept for later texts.

    ``compute`` takes parts with their leading spaces; ``opening`` is what the
    tokenizer puts before a text, a space or nothing. The table starts afresh
    when it holds ``limit`` parts, so its memory is bounded."""

    def __init__(self, compute: Callable[[Sequence[str]], Sequence[Any]], opening: str = "", limit: int = 600_000):
        self.compute = compute
        self.opening = opening
        self.limit = limit
        self.known: dict[str, Any] = {}

    def parts(self, text: str) -> tuple[list[str], list[Any]]:
        """The parts of ``text`` and the result of each."""
        parts = text.split(" ")
        found = self._find(parts)
        missing = [i for i, x in enumerate(found) if x is None]
        if any(_loose(parts[i]) for i in missing):
            parts = split_at_spaces(text)
            found = self._find(parts)
            missing = [i for i, x in enumerate(found) if x is None]
        if len(self.known) + len(missing) > self.limit:
            self.known.clear()
        for i, result in zip(missing, self.compute([(" " if i else self.opening) + parts[i] for i in missing])):
            found[i] = result
            if i and len(parts[i]) < 100:
                self.known[parts[i]] = result
        return parts, found

    def _find(self, parts: list[str]) -> list[Any]:
        found = list(map(self.known.get, parts))
        if not self.opening:
            found[0] = None  # the table's parts have a leading space, the first has none
        return found


class _Numbers(dict):
    """Gives each new part the next number and lists it in ``new``."""

    def __init__(self):
        self.start = 0
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        number = self[part] = self.start + len(self.new)
        self.new.append(part)
        return number


class JoinedPieces:
    """Results for whole texts, as bytes, joined from those of their parts.

    ``compute`` takes the new parts of many texts at once, with their leading
    spaces. ``lines`` says that the tokenizer also cuts before and after a single
    line feed between visible characters, so that lines start new parts.

    While ``compute`` runs, a text is a list of the numbers of its parts, which
    takes a small share of the memory of the parts themselves. The table starts
    afresh when it holds ``limit`` parts, and long parts aren't kept."""

    def __init__(self, compute: Callable[[Sequence[str]], Sequence[bytes]], limit: int, lines: bool = False):
        self.compute = compute
        self.lines = lines
        self.limit = limit
        self.numbers = _Numbers()
        self.known: list[bytes] = []

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The result for each text; a null text counts as empty."""
        if len(self.known) > self.limit:
            self.numbers, self.known = _Numbers(), []
        numbers, new = self.numbers, self.numbers.new
        firsts, rows = [], []  # first parts are the only ones without a space before them
        for text in texts:
            text = text or ""
            first, *parts = (text.replace("\n", " \n") if self.lines else text).split(" ")
            before = len(new)
            row = list(map(numbers.__getitem__, parts))
            # Parts that can't stand apart never stay in the table, so they are new each time.
            if parts and (_loose(first) or any(_loose(part.removeprefix("\n") if self.lines else part) for part in new[before:])):
                for part in new[before:]:
                    del numbers[part]
                del new[before:]
                first, *parts = split_at_spaces(text)
                row = list(map(numbers.__getitem__, parts))
            firsts.append(first)
            rows.append(row)
        coded = self.compute([*firsts, *(part if self.lines and part[0] == "\n" else f" {part}" for part in new)])
        self.known += coded[len(firsts) :]
        found = [b"".join([first, *map(self.known.__getitem__, row)]) for first, row in zip(coded, rows)]
        for part in new:
            if len(part) >= 100:
                self.known[numbers.pop(part)] = b""
        numbers.start, numbers.new = len(self.known), []
        return found
