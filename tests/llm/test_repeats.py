"""Hashes of runs of symbols."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from wordloom.llm.repeats import BASE, BLOCK, MASK, grams


@pytest.mark.parametrize("length", [1, 13, 200, BLOCK])
def test_hashes_are_polynomials_in_long_texts_too(length):
    symbols = np.random.default_rng(length).integers(0, 1 << 64, 2 * BLOCK + 500, dtype=np.uint64)
    found = grams(symbols, length)
    assert len(found) == len(symbols) - length + 1
    for at in (0, 1, BLOCK - length, BLOCK - length + 1, BLOCK, len(found) - 1):
        expected = 0
        for symbol in symbols[at : at + length].tolist():
            expected = (expected * BASE + symbol) & MASK
        assert int(found[at]) == expected


def test_hashing_a_long_text_holds_little_beside_the_hashes():
    symbols = np.arange(1 << 20, dtype=np.uint64)
    tracemalloc.start()
    grams(symbols, 200)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10 * len(symbols)
