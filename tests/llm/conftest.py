"""Small made-up document tables."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts or (doc_id, text[, lang, source]) rows."""

    def build(rows):
        full = []
        for i, r in enumerate(rows):
            r = r if isinstance(r, tuple) else (i, r)
            text = r[1]
            lang, source = (r[2:] + ("en", "s0"))[:2] if len(r) == 2 else r[2:4]
            full.append((r[0], text, lang, source, len(text) if text is not None else None))
        return spark.createDataFrame(full, DOCUMENTS)

    return build
