"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, `row` string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table from ``(doc_id, text)`` pairs; ``size`` and ``row`` clash with names used inside."""

    def build(rows, lang="en", source="a"):
        return spark.createDataFrame([(i, t, lang, source, 1, "x") for i, t in rows], SCHEMA)

    return build


# Made-up texts: none, empty, one character, white space of all kinds, letters of two and three bytes.
ODD = [(1, None), (2, ""), (3, "a"), (None, "b\x0b\x0c c\r\n"), (4, "  \t "), (5, "é ñ 語 a b"), (5, "é ñ 語 a b")]


@pytest.fixture(scope="session")
def odd(documents):
    return documents(ODD)
