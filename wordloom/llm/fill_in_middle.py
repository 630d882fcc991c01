"""Fill-in-the-middle training texts: a text cut in three, with its middle moved to the end.

Texts stay UTF-8 bytes throughout.  A sparse index holds only the characters
of several bytes, each with its position and the excess bytes up to it, so
cuts convert between characters and bytes by binary search, and spans of
ASCII text by plain arithmetic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.rows import carry, restore

#: Marks before the prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
CUT = pa.struct([("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])
CUT_TYPE = "struct<n_units:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class WideCharacters:
    """The characters of a UTF-8 text that take several bytes: first byte, and excess bytes up to and including each."""

    def __init__(self, data: np.ndarray):
        wide = np.flatnonzero(data >= 0xC0)
        lead = data[wide]
        self.excess = np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))
        self.first_byte = wide
        self.position = wide - np.concatenate([[0], self.excess[:-1]]) if len(wide) else wide
        self.length = len(data) - (int(self.excess[-1]) if len(wide) else 0)

    def _excess_before(self, places: np.ndarray, cut: int) -> int:
        k = int(np.searchsorted(places, cut))
        return int(self.excess[k - 1]) if k else 0

    def to_bytes(self, characters: int) -> int:
        """Bytes that the first characters take."""
        return characters + self._excess_before(self.position, characters)

    def to_characters(self, size: int) -> int:
        """Characters in the first bytes; the cut must not split a character."""
        return size - self._excess_before(self.first_byte, size)


def word_ends(data: np.ndarray) -> np.ndarray:
    """End, in bytes, of each word with the white space before it; white space at the end of the text is one more."""
    space = IS_SPACE[data]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def cut_text(text: bytes, draws: list[int], units: str, share: int, suffix_first: int) -> tuple:
    """(units, form, characters of prefix and middle, output) of one text."""
    data = np.frombuffer(text, np.uint8)
    wide = WideCharacters(data)
    ends = word_ends(data) if units == "words" else None
    n = wide.length if ends is None else len(ends)
    if not text or draws[2] % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    cuts = sorted(d % (n + 1) for d in draws[:2])
    a, b = (wide.to_bytes(c) if ends is None else int(ends[c - 1]) if c else 0 for c in cuts)
    prefix_chars = wide.to_characters(a)
    middle_chars = wide.to_characters(b) - prefix_chars
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", prefix_chars, middle_chars, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", prefix_chars, middle_chars, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def with_middles_last(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", units: str = "words", share: int = 50, suffix_first: int = 80, seed: int = 42
) -> DataFrame:
    """Add n_units, form, prefix_chars, middle_chars and output to every row.

    ``share`` percent of the texts are cut at two random places between
    ``units``, which are "words" (each with the white space before it) or
    "characters".  Of these, ``suffix_first`` percent put the suffix first
    (form "spm"), the others the prefix ("psm"); the middle always comes last.
    Empty texts, those that hold a mark themselves and all others stay as
    they are (form "plain", without sizes).

    Draws depend only on the seed and the document id, so repeated rows and
    reruns are cut alike; a null id counts as an empty one, a null text as an
    empty text.  Columns of the result's names are replaced.
    """
    if units not in ("words", "characters"):
        raise ValueError(f"units are words or characters, not {units}")

    def cut(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = []
        for value, digest in zip(texts, digests.to_pylist()):
            content = value.as_buffer().to_pybytes() if value.is_valid else b""
            rows.append(cut_text(content, [int(digest[i : i + 8], 16) for i in range(0, 32, 8)], units, share, suffix_first))
        columns = list(zip(*rows)) or [()] * len(CUT)
        columns[-1] = pa.array(columns[-1], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, CUT)], fields=list(CUT))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    done = carry(docs, cut=F.arrow_udf(cut, CUT_TYPE)(F.col(text).cast("binary"), digest))
    return restore(done, **{f.name: F.col("cut")[f.name] for f in CUT})


def restored(output: Column, form: Column) -> Column:
    """The original text of an output and its form."""
    parts = F.split(output, "<[PSM]>", -1)
    order = F.when(form == "psm", F.array(F.lit(1), F.lit(3), F.lit(2))).otherwise(F.array(F.lit(2), F.lit(3), F.lit(1)))
    return F.when(form == "plain", output).otherwise(F.array_join(F.transform(order, lambda i: F.get(parts, i)), ""))
