"""64-bit similarity fingerprints of texts from hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEED = 42
#: Hashes unpacked to single bits at once; bounds memory for very long texts.
BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of one UTF-8 text: a bit is set if over half of its shingles' XXH64 hashes set it.

    A-Z are lower-cased; words are runs of bytes other than ASCII white space.
    A text of fewer words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in joined), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i : i + BLOCK]
        votes += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column (long holding 64 bits) of a text column; null counts as empty."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle) for t in texts], pa.int64())

    return F.arrow_udf(fingerprints, "long")(text.cast("binary"))
