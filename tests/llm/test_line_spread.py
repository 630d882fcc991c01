"""Boilerplate removal equals a plain count of sites per line."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from wordloom.llm.line_spread import without_boilerplate

SPACE = " \t\r\x0b\x0c"


def plain(rows, sites):
    """Texts without lines on many sites, but for the first occurrence by (doc_id, position)."""
    held, first = defaultdict(set), {}
    for doc, text, _, site in rows:
        for pos, line in enumerate((text or "").split("\n")):
            line = line.strip(SPACE)
            if site is not None:
                held[line].add(site)
            at = (-1 if doc is None else doc, pos)
            first[line] = min(first.get(line, at), at)
    out = []
    for doc, text, _, _ in rows:
        if text is None:
            out.append((doc, None, 0))
            continue
        lines = text.split("\n")
        kept = [x for p, x in enumerate(lines) if not x.strip(SPACE) or len(held[x.strip(SPACE)]) < sites or first[x.strip(SPACE)] == (-1 if doc is None else doc, p)]
        out.append((doc, "\n".join(kept), len(lines) - len(kept)))
    return out


def test_equals_plain_count(documents):
    rnd = random.Random(8)
    pool = [f"line {i}" for i in range(40)] + ["", "  ", "\t line 1", "line 2\r"]
    rows = [(i, "\n".join(rnd.choice(pool[: rnd.randrange(2, 44)]) for _ in range(rnd.randrange(0, 9))), "en", f"s{rnd.randrange(25)}") for i in range(300)]
    rows += [(3, "line 1\nline 2", "en", "s1"), rows[5], rows[5], (None, "line 3\nx", "en", None), (900, None, "en", "s1"), (901, "line 1\n" * 5000, "en", "s1")]
    for sites in (2, 10, 20):
        out = without_boilerplate(documents(rows), sites).collect()
        assert sorted(map(repr, ((r.doc_id, r.text, r.n_lines_removed) for r in out))) == sorted(map(repr, plain(rows, sites)))


def test_extra_columns_and_empty_table(documents):
    docs = documents([(1, "a\nb", "en", "x"), (2, "a\nc", "en", "y")])
    odd = docs.withColumns({"lines": F.lit("mine"), "gone": F.lit(1), "pos": F.lit(2)})
    out = without_boilerplate(odd, 2).orderBy("doc_id").collect()
    assert [(r.text, r.lines, r.gone, r.n_lines_removed) for r in out] == [("a\nb", "mine", 1, 0), ("c", "mine", 1, 1)]
    assert without_boilerplate(documents([]), 2).count() == 0
