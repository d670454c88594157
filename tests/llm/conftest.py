"""Public tokenizer files come from the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return folder


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for these tests: empty, blank, very long, repeated."""
    return [
        None, "", " ", "  two  spaces ", "one", "tab\tand\r\nlines\n\n", "x" * 5000, "ab" * 2000, "Ünïcödé 龘 ▁ \U0001f600 's 'll",
        "same text here for all of us", "same text here for all of us", "a b c d e f g h " * 800, "!'s we're <s> </s> <|endoftext|> end", "\x00 nul",
    ]
