"""Allow and block rules for URLs, matched by a bit-parallel wildcard automaton.

Rules become glob patterns over the canonical URL (host and path).  All
patterns are packed side by side into the bits of several 64-bit words, one
bit per pattern position.  Reading one byte advances every pattern of every
URL of a batch with a shift, an AND and an OR.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.rows import ascii_lower


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def globs(self) -> tuple[str, str]:
        """``*`` stands for any bytes but a slash, ``**`` for any bytes."""
        return f"{self.host}{self.path}**", f"*.{self.host}{self.path}**"

    def __str__(self) -> str:
        return self.host + self.path


class GlobAutomaton:
    """Shift-And automaton over UTF-8 bytes for many glob patterns at once."""

    def __init__(self, globs: list[str]):
        bits = sum(len(g.replace("*", "").encode()) + 1 for g in globs)
        size = bits // 64 + 1
        self.step = np.zeros((256, size), "<u8")  # bits entered by reading a byte
        self.stay = np.zeros((256, size), "<u8")  # bits kept by a wildcard
        self.start = np.zeros(size, "<u8")
        self.final = np.zeros((len(globs), size), "<u8")
        at = 0
        for k, glob in enumerate(globs):
            self._set(self.start, at)
            data, i = glob.encode(), 0
            while i < len(data):
                if data[i : i + 1] == b"*":
                    deep = data[i : i + 2] == b"**"
                    for byte in range(256):
                        if deep or byte != ord("/"):
                            self._set(self.stay[byte], at)
                    i += 1 + deep
                else:
                    at += 1
                    self._set(self.step[data[i]], at)
                    i += 1
            self._set(self.final[k], at)
            at += 1

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1 << bit % 64)

    def match(self, values: list[bytes]) -> np.ndarray:
        """Boolean matrix: which value matches which glob as a whole."""
        lengths = np.array([len(v) for v in values], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        left = -lengths[order]
        data = np.frombuffer(b"".join(values) + b"\0", np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(values), 1))
        for i in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(left, -i, "left"))  # values longer than i come first
            now, byte = state[:n], data[starts[:n] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.zeros((len(values), len(self.final)), dtype=bool)
        found[order] = ((state[:, None, :] & self.final[None]) != 0).any(axis=2)
        return found


def longest_rule(url: Column, rules: list[Rule]) -> Column:
    """Position in ``rules`` of the longest rule that fits a canonical URL, or null; ties go to the first."""
    ranked = sorted(range(len(rules)), key=lambda i: -len(str(rules[i])))

    def judge(urls: pa.Array) -> pa.Array:
        automaton = GlobAutomaton([g for i in ranked for g in rules[i].globs])
        fits = automaton.match([u or b"" for u in urls.cast(pa.binary()).to_pylist()])
        fits = fits.reshape(len(urls), len(ranked), 2).any(axis=2)
        best = np.array(ranked, dtype=np.int32)[fits.argmax(axis=1)] if ranked else np.zeros(len(urls), np.int32)
        return pa.array(best, pa.int32(), mask=~fits.any(axis=1))

    return F.arrow_udf(judge, "int")(url)


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path follows up to ``?`` or ``#``.  A null URL
    or one without ``://`` has an empty host and path.  The longest fitting rule
    decides; without one, ``rule`` is null and ``default`` is the verdict.
    Columns of the result's names are replaced.
    """
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    parts = pages.withColumns({"host": ascii_lower(part(1)), "path": part(2)})
    judged = parts.withColumn("rule", longest_rule(F.concat("host", "path"), rules))
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("rule")) if values else F.lit(None).cast("string")
    return judged.withColumn("verdict", F.coalesce(pick([r.verdict for r in rules]), F.lit(default))).withColumn("rule", pick([str(r) for r in rules]))
