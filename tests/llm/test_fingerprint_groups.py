"""Fingerprint links equal those of comparing all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from wordloom.llm.fingerprint_groups import document_groups, near_pairs, with_groups
from wordloom.llm.fingerprints import text_fingerprint


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_near_pairs_equal_all_pairs(spark, distance):
    rnd = random.Random(distance)
    centres = [rnd.getrandbits(64) for _ in range(12)]
    values = set(centres) | {0, 1, 1 << 63, (1 << 64) - 1}
    for c in centres:
        for _ in range(8):
            values.add(c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(1, 8))))
    found = near_pairs(spark.createDataFrame([(signed(v),) for v in values], "fp long"), distance).distinct().collect()
    expected = {frozenset((a, b)) for a in values for b in values if a != b and bin(a ^ b).count("1") <= distance}
    assert {frozenset((r.a % 2**64, r.b % 2**64)) for r in found} == expected


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  one\ttwo one TWO x"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(text.encode(), 3) % 2**64 == expected
    assert text_fingerprint(b"Two words", 3) % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)
    assert text_fingerprint(b" \n", 3) == text_fingerprint(None, 3) == 0


def test_groups(documents):
    rnd = random.Random(1)
    base = [rnd.choice("abcdefghijklmnopqrstuvwxyz") * 2 + str(rnd.randrange(99)) for _ in range(4000)]
    near = [*base[:2000], "changed", *base[2001:]]
    texts = [(9, " ".join(base)), (4, " ".join(near)), (7, "other text here"), (5, None), (6, ""), (9, " ".join(base)), (None, "Other text HERE"), (2, "\n")]
    docs = documents(texts).withColumnRenamed("lang", "group")
    rows = with_groups(docs).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.component_id) for r in rows) == [(-1, 7), (2, 2), (4, 4), (5, 2), (6, 2), (7, 7), (9, 4), (9, 4)]
    small = document_groups(docs).collect()
    assert sorted(map(str, ((r.doc_id, r.fingerprint, r.component_id) for r in small))) == sorted(map(str, ((r.doc_id, r.fingerprint, r.component_id) for r in rows)))
    assert with_groups(documents([])).count() == 0
