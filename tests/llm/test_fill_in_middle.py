"""Texts cut in three equal a plain version that works on characters, and can be restored."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from wordloom.llm.fill_in_middle import WideCharacters, restored, with_middles_last
from wordloom.llm.queries import document_middles

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id, text, units):
    """The same cuts on a Python string."""
    text = text or ""
    pieces = WORD.findall(text) if units == "words" else list(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(pieces)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(x) for x in (pieces[:a], pieces[a:b], pieces[b:]))
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def odd_texts():
    rnd = random.Random(5)
    made = ["".join(rnd.choice("ab é漢😀 \u0085\t\n<>") for _ in range(rnd.randrange(60))) for _ in range(300)]
    long = "".join(rnd.choice(["word ", "né ", "漢字\n", "😀", "   "]) for _ in range(60_000))
    return [*made, None, "", " ", "\n\t ", "one", " one", "one ", "a <P> b", "<S>", "x<M>", "<P", "S>", long, long + " "]


@pytest.mark.parametrize("units", ["words", "characters"])
def test_equals_plain_cuts(documents, units):
    rows = [*enumerate(odd_texts()), (3, "a repeated id"), (3, "a repeated id"), (None, "no id at all")]
    docs = documents(rows).withColumnRenamed("lang", "cut").withColumnRenamed("n_chars", "output")
    out = with_middles_last(docs, units=units)
    assert out.columns == ["doc_id", "text", "cut", "source", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    found = out.withColumn("back", restored(out.output, out.form)).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc_id, r.text, units)
        assert r.back == (r.text or "")


def test_wide_characters_convert_every_cut():
    text = "aé漢b😀😀 z漢"
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    for i in range(len(text) + 1):
        size = len(text[:i].encode())
        assert (wide.to_bytes(i), wide.to_characters(size)) == (size, i)
    assert wide.length == len(text) and len(wide.excess) == 5


def test_empty_table_and_wrong_units(documents):
    assert with_middles_last(documents([])).count() == 0
    with pytest.raises(ValueError):
        with_middles_last(documents([]), units="lines")


def test_digests(documents, spark, scratch):
    texts = odd_texts()
    documents(texts).write.parquet(f"{scratch}/documents.parquet")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {tuple(r) for r in document_middles(spark, scratch).collect()}
    expected = {(i, n, form, p, m, sha(out), sha(t or "")) for i, t in enumerate(texts) for n, form, p, m, out in [plain(i, t, "words")]}
    assert found == expected
