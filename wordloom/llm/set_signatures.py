"""Signatures that similar sets are sure to share, after PartEnum.

Two sets of sizes a and b whose similarity (Jaccard) is at least t differ in
at most (a + b) (1 - t) / (1 + t) elements.  Sets of about the same size form
a band.  A band partitions the domain of elements into levels and each level
into two halves.  If a pair differs in at most d elements, at most d / 2
levels hold more than one of them; in any other level one of the halves
agrees.  So each set lists, for enough levels, both halves, and a similar
pair has one of these signatures in common.  Finer parts would say more each,
but make half as many signatures again, which are most of what a join moves.

Halves without elements say nothing and are left out.  A set counts as many
levels as it needs without the ones where that can happen; if it has too few,
it also lists single elements, as many as any similar set must share.

Sets that share a signature need not be similar.  Parity bits tell most of
those apart: every element flips one bit of a row of bits, so two sets differ
in at least as many elements as their rows differ in bits.  Sets with more
elements than bits fill such a row evenly, so they have a second, longer one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

from wordloom.llm.repeats import BASE, MASK, grams, mixed

PARTS = 2
#: Bits of a signature: enough that few differ in no bit by chance, which costs a comparison but no result.
SIGNATURE_BITS = 48
#: Largest size of a band over its smallest: wider bands need more levels, narrower ones make more sets belong to two.
BAND = 1.5
#: Levels of a band beyond those needed if none had empty halves.
SPARE = 0.15
#: Longs of parity bits of a set.
PARITY_LONGS = 16
#: ASCII letters lower-cased.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingles(text: bytes | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``length`` words; fewer words are one run, no words none."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.unique(mixed(grams(hashes, min(length, len(words))) + np.uint64(min(length, len(words)))))


def most_different(a: int, b: int, percent: int) -> int:
    """Elements that sets of these sizes may have apart if 100 * intersection >= percent * union."""
    return (a + b) * (100 - percent) // (100 + percent)


def parities(elements: np.ndarray, longs: int = PARITY_LONGS) -> np.ndarray:
    """Parity bits of a set, as so many longs."""
    places = (mixed(elements + np.uint64(BASE)) >> np.uint64(32)) % np.uint64(64 * longs)
    odd = np.bincount(places.astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def long_parities(elements: np.ndarray) -> bytes | None:
    """At least one parity bit for each element of a set for which ``parities`` has fewer; None for smaller sets."""
    if len(elements) <= 64 * PARITY_LONGS:
        return None
    return parities(elements, 1 << ((len(elements) - 1) // 64).bit_length()).tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two rows of ``long_parities`` differ, the longer one folded to the length of the other."""
    short, long = sorted((np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short).sum())


@lru_cache
def band_edges(upto: int) -> tuple[int, ...]:
    """First size of each band, up to the one after ``upto``."""
    edges = [1]
    while edges[-1] <= upto:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND)))
    return tuple(edges)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set of 64-bit elements, for pairs with 100 * intersection >= percent * union."""
    size = len(elements)
    if not size:
        return elements
    largest = size * 100 // percent  # partner
    edges = band_edges(1 << largest.bit_length())
    out = []
    for band in range(np.searchsorted(edges, size, "right") - 1, np.searchsorted(edges, largest, "right")):
        last = edges[band + 1] - 1
        levels = int((most_different(last, last, percent) // 2 + 1) * (1 + SPARE)) + 1
        needed = most_different(size, min(last, largest), percent) // 2 + 1
        out.append(_band_signatures(elements, band + 1, levels, needed))
        if len(out[-1]) == 0 or out[-1][0] == 0:  # too few levels
            shared = -(-size * percent // 100)
            out[-1] = np.append(out[-1][1:], mixed(elements[: size - shared + 1] + np.uint64(band + 1)))
    return np.unique(np.concatenate(out) >> np.uint64(64 - SIGNATURE_BITS))


def _band_signatures(elements: np.ndarray, band: int, levels: int, needed: int) -> np.ndarray:
    """Hashes of all non-empty halves in the first levels; led by a zero if fewer than ``needed`` levels are certain."""
    spread = mixed(elements + np.uint64(band * BASE & MASK))
    cell = ((spread >> np.uint64(32)) * np.uint64(levels * PARTS) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    counts = np.bincount(cell, minlength=levels * PARTS)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread[order])])
    ends = np.cumsum(counts)
    parts = (sums[ends] - sums[ends - counts]).reshape(levels, PARTS)
    filled = (counts > 0).reshape(levels, PARTS).sum(axis=1)
    certain = np.cumsum(filled == PARTS)
    used = int(np.searchsorted(certain, needed)) + 1
    full = counts.reshape(levels, PARTS) > 0
    names = np.arange(1, levels * PARTS + 1, dtype=np.uint64).reshape(levels, PARTS) * np.uint64(BASE) + np.uint64(band)
    found = mixed(parts + names)[:used][full[:used]]
    return found if used <= levels else np.append(np.uint64(0), found)
