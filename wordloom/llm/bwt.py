"""Repeated strings from Burrows-Wheeler transforms that are built in shards and merged.

Texts are read with a stride: the symbol of a position stands for the
``stride`` bytes from there, and the next symbol follows ``stride`` bytes
later, so one transform holds the strings of every phase.  Shards are sorted
by themselves.  Merging keeps only the interleave, which says from which
shard each suffix comes.  Every refinement sorts it by one symbol more,
moving each entry by the symbol before its suffix; no suffix is compared or
sorted again.  Entries that still share a block after n refinements have a
common prefix of n symbols.  Shards need to be sorted by n symbols only: the
order within a block changes neither what it holds nor later blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wordloom.llm.repeats import BYTE_SYMBOLS, grams

END = np.uint64(0)


@dataclass
class Transform:
    """Suffix positions in order, and the symbol before each; ``ends`` counts the empty suffixes, which come first."""

    suffixes: np.ndarray
    before: np.ndarray
    ends: int


def transform(texts: list[bytes], stride: int, length: int) -> Transform:
    """Burrows-Wheeler transform of texts of at least ``stride`` bytes each, sorted by the first ``length`` bytes of each suffix.

    A text of n bytes has the positions 0 to n; its last ``stride`` ones start
    empty suffixes.  Texts follow each other, and equal suffixes keep their order.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    within = np.arange(int(sizes.sum())) - np.repeat(starts, sizes)
    left = np.repeat(sizes, sizes) - within  # positions up to the text's end
    symbols = np.zeros(len(within), np.uint64)
    found = grams(BYTE_SYMBOLS[np.frombuffer(b"\0".join(texts), np.uint8)], stride)
    symbols[: len(found)] = found | np.uint64(1)  # never END
    symbols[left <= stride] = END  # these would reach into the next text
    before = np.where(within >= stride, np.roll(symbols, stride), END)
    rank, step = ranked(symbols), stride
    while step < min(length, sizes.max()):  # ranks by twice as many symbols each time
        after = np.where(left > step, np.roll(rank, -step) + np.uint32(1), np.uint32(0))
        rank = ranked((rank.astype(np.uint64) << np.uint64(32)) | after)
        step *= 2
    order = stable_order(rank)
    return Transform(order, before[order], stride * len(texts))


def ranked(symbols: np.ndarray) -> np.ndarray:
    """Rank of each symbol among the distinct ones, in half the bytes."""
    order = stable_order(symbols.astype(np.uint32))  # by the lower half, then by the upper one
    order = order[stable_order((symbols >> np.uint64(32)).astype(np.uint32)[order])]
    ordered = symbols[order]
    new = np.zeros(len(symbols), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    del ordered
    ranks = np.empty(len(symbols), np.uint32)
    ranks[order] = np.cumsum(new, dtype=np.uint32)
    return ranks


def stable_order(values: np.ndarray) -> np.ndarray:
    """Stable order of fewer than 2^32 values of up to 32 bits.

    Each value is sorted together with its place, as one number, which is far faster than sorting places by value.
    """
    packed = values.astype(np.uint64) << np.uint64(32)
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return packed.astype(np.uint32)


def merge(shards: list[Transform], refinements: int) -> tuple[np.ndarray, np.ndarray]:
    """(shard, block) of every suffix in merged order; suffixes of a block share ``refinements`` symbols.

    There must be fewer than 2^32 suffixes.  END stands before some of them.
    """
    kind = np.uint16 if len(shards) < 1 << 16 else np.uint32
    sizes = [len(s.suffixes) for s in shards]
    come_from = np.repeat(np.arange(len(shards), dtype=kind), sizes)
    ends = np.repeat(np.arange(len(shards), dtype=kind), [s.ends for s in shards])
    before = ranked(np.concatenate([s.before for s in shards]))  # END is 0 here too, being the least
    block = np.zeros(len(come_from), np.uint32)
    for _ in range(refinements):
        symbol = np.empty_like(before)
        symbol[stable_order(come_from)] = before
        moved = stable_order(symbol)[-(len(come_from) - len(ends)) :]  # all but those after END, which come first
        symbol, block = symbol[moved], block[moved]
        new = np.ones(len(come_from), bool)
        new[len(ends) + 1 :] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        come_from = np.concatenate([ends, come_from[moved]])
        del symbol, moved
        block = np.cumsum(new, dtype=np.uint32)
    return come_from, block


def repeated_starts(texts: list[bytes], length: int, stride: int, shard_bytes: int) -> list[np.ndarray]:
    """For each text, the starts of strings of ``length`` bytes that also start elsewhere in the texts.

    ``length`` is a multiple of ``stride``, and no text is shorter than it.
    """
    shards, offsets, held, size, at = [], [], [], 0, 0
    for i, t in enumerate(texts):
        held.append(t)
        size += len(t) + 1
        if size >= shard_bytes or i == len(texts) - 1:
            shards.append(transform(held, stride, length))
            offsets.append(at)
            at, held, size = at + size, [], 0
    come_from, block = merge(shards, length // stride)
    position = np.empty(at, np.uint32)
    position[stable_order(come_from)] = np.concatenate([(s.suffixes + o).astype(np.uint32) for s, o in zip(shards, offsets)])
    again = np.zeros(at, bool)
    same = block[1:] == block[:-1]
    again[position[1:][same]] = True
    again[position[:-1][same]] = True
    ends = np.cumsum([len(t) + 1 for t in texts])
    return [np.flatnonzero(again[e - len(t) - 1 : e]) for t, e in zip(texts, ends.tolist())]
