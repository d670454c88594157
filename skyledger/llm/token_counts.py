"""Token counts of whole texts by a finite-state transducer.

Counting tokens needs no tokens. A piece vocabulary is compiled into a
deterministic transducer: a state holds what the text so far leaves open (its
end that may still become part of a longer piece, with the piece that ends at
each place in it), and a transition carries the number of tokens that one more
character adds, which may be none or negative when pieces join. Only states
that texts reach are built. A space after another character brings every state
to the same one, so the map of a chunk between such spaces doesn't depend on
what came before: chunks are counted apart, and a prefix sum over them gives
the running count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.byte_pairs import ship, tokenizer_file
from skyledger.llm.pieces import PieceTable
from skyledger.llm.shingles import blocks
from skyledger.sources.tables import read_table

SPACE = "▁"
_START, _UNKNOWN = "", None


class PieceTransducer:
    """Counts the pieces of texts by a BPE vocabulary with scores.

    ``scores`` maps pieces to their merge scores, higher merging first. A
    character outside the vocabulary counts one token for each of its bytes."""

    def __init__(self, scores: dict[str, float], states: int = 200_000):
        crossing = [piece for piece in scores if SPACE in piece.lstrip(SPACE)]
        if crossing:
            raise ValueError(f"pieces that span a space can't be counted by chunks: {crossing[:3]}")
        self.scores = scores
        self.longest = max(map(len, scores), default=0)
        self.openings = {piece[:n] for piece in scores for n in range(1, len(piece))}
        self.limit = states
        self.whole: dict[str, bool] = {}
        self.side_by_side: dict[tuple[str, str], bool] = {}
        self._clear()

    @classmethod
    def load(cls, path: str) -> "PieceTransducer":
        """Compile a sentencepiece BPE model with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        return cls(
            {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)}
        )

    def _clear(self) -> None:
        self.states: dict[tuple, int] = {}
        self.keys: list[tuple] = []
        self.steps: list[dict[str, tuple[int, int]]] = []
        self._state(("", ((_START, 0),)))

    def _state(self, key: tuple) -> int:
        if key not in self.states:
            self.states[key] = len(self.keys)
            self.keys.append(key)
            self.steps.append({})
        return self.states[key]

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best pair again and again."""
        parts: list[str | None] = list(text)
        following = list(range(1, len(parts) + 1))
        previous = list(range(-1, len(parts)))
        queue = [(-self.scores[text[i : i + 2]], i, text[i : i + 2]) for i in range(len(parts) - 1) if text[i : i + 2] in self.scores]
        heapify(queue)
        while queue:
            _, i, piece = heappop(queue)
            j = following[i]
            if parts[i] is None or j >= len(parts) or parts[i] + (parts[j] or "") != piece:
                continue
            parts[i], parts[j], following[i] = piece, None, following[j]
            previous[following[i]] = i
            for a, b in ((previous[i], i), (i, following[i])):
                if a >= 0 and b < len(parts) and (new := parts[a] + parts[b]) in self.scores:
                    heappush(queue, (-self.scores[new], a, new))
        return [x for x in parts if x is not None]

    def _fits(self, before: str | None, piece: str) -> bool:
        """Whether ``piece`` can follow ``before`` in a tokenized text."""
        if piece not in self.whole:
            self.whole[piece] = self.merged(piece) == [piece]
        if not self.whole[piece] or before is _UNKNOWN or before == _START:
            return self.whole[piece]
        pair = before, piece
        if pair not in self.side_by_side:
            self.side_by_side[pair] = self.merged(before + piece) == [before, piece]
        return self.side_by_side[pair]

    def _step(self, state: int, character: str) -> tuple[int, int]:
        """Build the transition from ``state`` on ``character``."""
        end, marks = self.keys[state]
        if character not in self.scores:
            added, key = len(character.encode()), ("", ((_UNKNOWN, 0),))
        else:
            end += character
            at = next(i for i, (before, _) in enumerate(marks) if end[i:] in self.scores and self._fits(before, end[i:]))
            added = marks[at][1] + 1
            marks = (*((piece, count - added) for piece, count in marks), (end[at:], 0))
            keep = next((i for i in range(len(end)) if end[i:] in self.openings), len(end))
            key = end[keep:], marks[keep:]
        self.steps[state][character] = step = self._state(key), added
        return step

    def count(self, text: str) -> int:
        """Number of tokens of a chunk, with spaces written as SPACE."""
        if len(self.keys) > self.limit:
            self._clear()
        steps, state, total = self.steps, 0, 0
        for character in text:
            if (step := steps[state].get(character)) is None:
                step = self._step(state, character)
            state, added = step
            total += added
        return total


@lru_cache(maxsize=1)
def _counted_chunks(path: str) -> PieceTable:
    """Kept by a Python worker from task to task."""
    transducer = PieceTransducer.load(path)
    return PieceTable(lambda parts: [transducer.count(part.replace(" ", SPACE)) for part in parts], opening=" ")


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, fitting_chars) of every document.

    Tokens are counted over the whole text, as ordinary text without begin or
    end tokens. ``fitting_chars`` is the length of the longest start of the
    text that ends before a space (or with the text) and has at most ``limit``
    tokens. A null text counts as empty and has no tokens. Rows are kept as
    they are; columns other than doc_id and text are ignored.
    """
    name = ship(documents.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _counted_chunks(SparkFiles.get(name))
        for batch in batches:
            for start, end in blocks(batch.column("text"), 4 << 20):
                part = batch.slice(start, end - start)
                rows = []
                for text in part.column("text").to_pylist():
                    if not text:
                        rows.append((0, 0, 0))
                        continue
                    parts, counts = chunks.parts(text)
                    total, fitting = sum(counts), len(text)
                    if total > limit:
                        inside = int(np.searchsorted(np.cumsum(counts), limit, side="right"))
                        fitting = sum(map(len, parts[:inside])) + max(0, inside - 1)
                    rows.append((len(text.encode()), total, fitting))
                size, tokens, fitting = (pa.array(x, pa.int64()) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), size, tokens, fitting], ["doc_id", "n_bytes", "n_tokens", "fitting_chars"])

    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, fitting_chars long"
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document by the 32,000-piece vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
