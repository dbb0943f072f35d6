"""Rows that corpus operators must survive; every text here is made up for the tests."""

from __future__ import annotations

import pytest

LONG = "lorem ipsum dolor sit amet " * 4000
ODD_TEXTS = [
    None, "", " \t\n", "\n\n\n", "a", "Ä ß é 漢字 😀 x", LONG, LONG, "x" * 30_000, "1 2 3\n" * 50,
    "The same line again, word for word.\nShort\n The SAME line again, word for word. ", "The same line again, word for word.",
    "don't  stop\r\n\x0b\x0c  ###$$$ <|endoftext|> \x00 end",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with a missing ID, repeated rows and columns named like those that operators add."""
    rows = [(i, t, None if i % 3 else "en", None, 1, "kept") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[-2], rows[-3], (None, "The same line again, word for word.", None, "s", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, n_dropped string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
