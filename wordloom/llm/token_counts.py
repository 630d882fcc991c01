"""Exact token counts of whole texts, long ones encoded in overlapping chunks.

A text longer than ``chunk`` characters is never encoded in one piece.  Two
neighbouring chunks overlap, and their tokens are joined at a white-space
boundary inside the overlap where both chunks are proven to agree: no token
of either crosses it, and all tokens from there to the last boundary of the
overlap are the same.  If no such place exists, the overlap is doubled, up
to the whole rest of the text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK, OVERLAP = 32_768, 1_024
#: Counts of single words kept by a worker before it starts anew.
WORDS_KEPT = 400_000
BOUNDARY = regex.compile(r"(?<=\S)\s")
#: Anything but long-established Latin letters and punctuation, on whose classes all pattern libraries agree.
UNUSUAL = regex.compile(r"[^\t\n\r\x20-\x7E\xA1-ɏ‐-‧€]")


def splice(text: str, encode, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Token ids of a text, from chunks of it joined where their tokens provably agree.

    ``encode`` maps a string to (ids, [(start, end), ...]) with character offsets.
    """
    ids: list[int] = []
    start, end = 0, min(chunk, len(text))
    left = encode(text[:end])
    while end < len(text):
        width = overlap
        while True:
            begin = max(start, end - width)
            stop = min(len(text), begin + chunk + width)
            right = encode(text[begin:stop])
            cut = _common_boundary(text, start, left, begin, right, end) if begin > start else start
            if cut is not None:
                break
            width *= 2
        ids += [t for t, (a, _) in zip(*left) if start + a < cut]
        right = [(t, (a, b)) for t, (a, b) in zip(*right) if begin + a >= cut]
        left = [t for t, _ in right], [(a + begin - cut, b + begin - cut) for _, (a, b) in right]
        start, end = cut, stop
    return ids + left[0]


def _common_boundary(text: str, start: int, left, begin: int, right, end: int) -> int | None:
    """A position in [begin, end) at which the tokens of both chunks can be joined."""
    cuts = [m.start() for m in BOUNDARY.finditer(text, begin + 1, end)]
    if len(cuts) < 2:
        return None
    last = cuts[-1]
    spans = [[(t, a + at, b + at) for t, (a, b) in zip(*side) if b + at > begin and a + at < end] for at, side in ((start, left), (begin, right))]
    for cut in cuts[len(cuts) // 2 : -1]:
        if any(a < p < b for side in spans for _, a, b in side for p in (cut, last)):
            continue
        one, two = ([x for x in side if cut <= x[1] < last] for side in spans)
        if one and one == two:
            return cut
    return None


class Counter:
    """Counts tokens of texts as the tokenizer file defines them, without added special tokens."""

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.words: dict[str, int] = {}
        config = json.loads(definition)
        self.special = [t["content"] for t in config["added_tokens"]]
        steps = (config.get("pre_tokenizer") or {}).get("pretokenizers") or [config.get("pre_tokenizer") or {}]
        self.pattern = None
        if steps[0].get("type") == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and "Regex" in steps[0]["pattern"]:
            # Text between matches is dropped, so each match is encoded by itself and its count can be kept.
            self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
            self.single = Tokenizer.from_str(definition)
            self.single.normalizer = None

    def encode(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        found = self.whole.encode(text, add_special_tokens=False)
        return found.ids, found.offsets

    def count(self, text: str, chunk: int, overlap: int) -> int:
        if len(text) > chunk:
            return len(splice(text, self.encode, chunk, overlap))
        if self.pattern is None or UNUSUAL.search(text) or any(s in text for s in self.special):
            return len(self.whole.encode(text, add_special_tokens=False).ids)
        normal = self.whole.normalizer.normalize_str(text) if self.whole.normalizer else text
        found = self.pattern.findall(normal)
        new = list({w for w in found if w not in self.words})
        if new:
            if len(self.words) + len(new) > WORDS_KEPT:
                self.words.clear()
                new = list(set(found))
            for w, e in zip(new, self.single.encode_batch(new, add_special_tokens=False)):
                self.words[w] = len(e.ids)
        return sum(map(self.words.__getitem__, found))


@lru_cache(maxsize=2)
def _counter(definition: str) -> Counter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Counter(definition)


def token_count(text: Column, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Number of tokens of each text under a tokenizer given as the content of its JSON file."""

    def counts(texts: pa.Array) -> pa.Array:
        counter = _counter(definition)
        return pa.array([counter.count(t.as_py() or "", chunk, overlap) for t in texts], pa.int64())

    return F.arrow_udf(counts, "long")(text)


def with_token_counts(docs: DataFrame, definition: str, limit: int, text: str = "text") -> DataFrame:
    """Add n_bytes, n_tokens and over_limit to every row.

    A null text counts as empty: zero bytes, zero tokens.  Repeated rows
    stay; columns of the result's names are replaced.
    """
    counted = docs.withColumn("n_tokens", token_count(F.col(text), definition))
    return counted.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "over_limit": F.col("n_tokens") > limit})
