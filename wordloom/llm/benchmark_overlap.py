"""Benchmark passages in documents, found by multi-pattern search after Wu and Manber.

Patterns are windows of consecutive benchmark words.  A document is read
from window end to window end: the last few words (a block) are looked up in
a shift table, which says how far the next possible window end is.  Only
where the shift is zero are the patterns whose last block has the same hash
compared word for word.  Short items are one window each, with a table of
their own per length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.rows import carry, restore
from wordloom.session import checkpoint_root

WINDOW = 13
#: Words in a block: more make zero shifts rarer, fewer make shifts longer.
BLOCK = 3
#: Most benchmark words searched for in one pass over the documents; their tables take about a kilobyte a word in each worker.
PASS_WORDS = 250_000
#: ASCII letters lower-cased, digits and all non-ASCII bytes kept, the rest taken as white space.
WORD_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
FOUND = "struct<n_words:bigint,spans:array<struct<first:int,last:int>>,items:array<string>>"
SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32())])
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.string()))])


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


class WuManber:
    """Finds windows of one length; ``patterns`` maps each window to the items that hold it."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = len(next(iter(patterns)))
        self.block = min(BLOCK, self.length)
        self.furthest = self.length - self.block + 1
        self.shifts: dict[int, int] = {}
        self.buckets: dict[int, list] = defaultdict(list)
        for window, items in patterns.items():
            for end in range(self.block, self.length + 1):
                key = hash(window[end - self.block : end])
                self.shifts[key] = min(self.shifts.get(key, self.furthest), self.length - end)
            self.buckets[key].append((list(window), items))

    def search(self, words: list[bytes]):
        """(first word, items) of every occurrence."""
        at, n, block = self.length, len(words), self.block
        shifts, furthest = self.shifts.get, self.furthest
        while at <= n:
            key = hash(tuple(words[at - block : at]))
            shift = shifts(key, furthest)
            if shift:
                at += shift
                continue
            for window, items in self.buckets.get(key, ()):
                if words[at - self.length : at] == window:
                    yield at - self.length, items
            at += 1


def searchers(items: list[tuple[str | None, bytes]], window: int) -> list[WuManber]:
    """One searcher per window length."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[i : i + size])].update(() if item is None else (item,))
    return [WuManber(p) for p in by_length.values()]


def find_items(text: Column, before: Column, items: list[tuple[str | None, bytes]], window: int) -> Column:
    """Add the spans of a text that windows of ``items`` cover, and their ids, to what an earlier pass found."""
    built: list[WuManber] = []

    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        if not built:
            built.extend(searchers(items, window))
        out = []
        for text, had in zip(texts.to_pylist(), earlier.to_pylist()):
            words = words_of(text)
            hits = [(first, first + s.length, found) for s in built for first, found in s.search(words)]
            spans: list[dict] = []
            for first, last in sorted([h[:2] for h in hits] + [(x["first"], x["last"]) for x in (had["spans"] if had else ())]):
                if spans and first <= spans[-1]["last"]:
                    spans[-1]["last"] = max(last, spans[-1]["last"])
                else:
                    spans.append({"first": first, "last": last})
            ids = set(had["items"] if had else ()).union(*(h[2] for h in hits))
            out.append({"n_words": len(words), "spans": spans, "items": sorted(ids)})
        return pa.array(out, FOUND_ARROW)

    return F.arrow_udf(search, FOUND)(text.cast("binary"), before)


def portions(benchmark: DataFrame, item: str, most_words: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's (item id, text) rows in portions of at most ``most_words`` words, each fetched when it is needed.

    A longer item is a portion of its own.  There is always a first portion.
    """
    portion, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col("text").cast("binary")).toLocalIterator():
        text = bytes(row[1] or b"")
        length = len(words_of(text))
        if size and size + length > most_words:
            yield portion
            portion, size = [], 0
        portion.append((row[0], text))
        size += length
    yield portion


def with_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = 0.05, text: str = "text", item: str = "item_id", pass_words: int = PASS_WORDS
) -> DataFrame:
    """Add n_words, spans, items, n_hit and contaminated to every row.

    ``spans`` are the word ranges [first, last) inside any benchmark window,
    ``items`` the ids of the items with such windows, sorted as strings, and
    ``n_hit`` the words in spans.  A text is contaminated if these are at
    least ``share`` of its words.  Null texts have no words, items without an
    id are searched for but not listed, and items without words never occur.
    Columns of the result's names are replaced.

    The benchmark is searched for in passes of at most ``pass_words`` words.
    What a pass has found is checkpointed before the next one starts, so the
    driver and the workers hold one portion of the benchmark at a time.
    """
    found = carry(docs, text=F.col(text), found=F.lit(None).cast(FOUND))
    for k, portion in enumerate(portions(benchmark, item, pass_words)):
        if k:
            checkpoint_root(docs.sparkSession)
            found = found.checkpoint()
        found = found.withColumn("found", find_items(F.col("text"), F.col("found"), portion, window))
    n_words, spans = F.col("found.n_words"), F.col("found.spans")
    n_hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    found = found.withColumn("n_hit", n_hit)
    dirty = (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * n_words)
    return restore(found, n_words=n_words, spans=spans, items=F.col("found.items"), n_hit=F.col("n_hit"), contaminated=dirty)
