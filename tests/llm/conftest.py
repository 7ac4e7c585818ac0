from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, lang, source), with a clashing extra column."""

    def make(rows):
        full = [(*r, *("en", "a")[len(r) - 2 :], 7) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, spans int")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: missing, blank, repeated, periodic and very long ones."""
    words = [f"w{i * 7919 % 1009}" for i in range(30_000)]
    plain = " ".join(words[:120])
    return [None, "", "   ", "one", plain, plain, plain + " more", "na " * 90, "x" * 500, " ".join(words), "Ünïcode  ß\n\n\t" * 12, "\x00" * 130, "!! ?? 12"]
