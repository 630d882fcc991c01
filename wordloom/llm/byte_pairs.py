"""Byte-level BPE: texts to token ids and back, merged by DuckDB queries inside each task.

A text is cut into words by the vocabulary's split pattern.  Words that are
not tokens themselves start as one token per byte; a recursive query joins
their neighbouring tokens with the merge table and contracts each word's
leftmost pair of least rank until no pair is left.  Decoding joins ids with
the vocabulary and concatenates the pieces in order.

Long words are cut into overlapping pieces, which the same query merges, and
spliced at tokens that both pieces have in common.  This is exact: a merge
across two neighbouring tokens depends on these two alone, and every pair of
neighbours in the result also stands in one of the pieces.
"""

from __future__ import annotations

import base64
from functools import cache, lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of more bytes are cut into pieces of this size, each starting half a piece after the one before.
LONG_WORD = 256
#: Encoded words kept by a worker, in two caches of half as many each, and texts handled at once, in bytes.
WORDS_KEPT, TEXTS_AT_ONCE = 240_000, 1 << 20

CODED = pa.struct([("tokens", pa.binary()), ("decoded", pa.binary())])

MERGE_WORDS = """
WITH RECURSIVE state(word, tokens, best) AS (
    SELECT word, tokens, 0::BIGINT FROM short_words
    UNION ALL
    SELECT s.word,
           CASE WHEN p.best IS NULL THEN s.tokens
                ELSE s.tokens[:p.best % 1024 - 1] || [(p.best // 1024)::INT] || s.tokens[p.best % 1024 + 2:] END,
           p.best
    FROM state s LEFT JOIN (
        SELECT word, min(id * 1024 + pos) AS best
        FROM (SELECT word, unnest(tokens[:-2]) AS a, unnest(tokens[2:]) AS b, unnest(range(1, len(tokens))) AS pos
              FROM state WHERE best IS NOT NULL)
        JOIN merges USING (a, b)
        GROUP BY word) p ON p.word = s.word
    WHERE s.best IS NOT NULL)
SELECT word, tokens FROM state WHERE best IS NULL ORDER BY word
"""

#: One step for long words whose pieces have no token in common, as in long runs of one letter: all pairs of a word's least rank merge at once, from the left up to
#: the first merge that creates a pair of lower rank, since that pair comes next.
MERGE_STEP = """
CREATE OR REPLACE TABLE long_words AS
WITH pairs AS (
    SELECT w.*, m.id, min(m.id) OVER (PARTITION BY word) AS best
    FROM (SELECT word, pos, token, lag(token) OVER o AS prev, lead(token) OVER o AS next, lead(token, 2) OVER o AS after,
                 row_number() OVER o AS i
          FROM long_words WINDOW o AS (PARTITION BY word ORDER BY pos)) w
    LEFT JOIN merges m ON m.a = w.token AND m.b = w.next),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY i) AS nth FROM pairs WHERE id = best),
apart AS (
    SELECT *, i - min(i) OVER (PARTITION BY word, i - nth) AS shift FROM hits),
judged AS (
    SELECT h.word, h.i, h.id, coalesce(least(l.id, r.id, d.id) < h.id, false) AS lower
    FROM apart h
    LEFT JOIN merges l ON l.a = h.prev AND l.b = h.id
    LEFT JOIN merges r ON r.a = h.id AND r.b = h.after
    LEFT JOIN merges d ON d.a = h.id AND d.b = h.id
    WHERE h.shift % 2 = 0),
picked AS (
    SELECT word, i, id
    FROM (SELECT *, sum(lower::INT) OVER (PARTITION BY word ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM judged)
    WHERE coalesce(before, 0) = 0)
SELECT p.word, p.pos, coalesce(a.id, p.token)::INT AS token
FROM pairs p
LEFT JOIN picked a ON a.word = p.word AND a.i = p.i
LEFT JOIN picked b ON b.word = p.word AND b.i = p.i - 1
WHERE b.i IS NULL
"""

#: All texts at once: one ordered group costs less than one for each text.
DECODE = "SELECT string_agg(piece, '' ORDER BY pos) FROM coded JOIN vocabulary USING (id)"


class BytePairCoder:
    """Encodes and decodes with the ranks of a .tiktoken file and its split pattern."""

    def __init__(self, ranks: str, pattern: str):
        self.pattern = regex.compile(pattern)
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        ids = np.array(list(self.ranks.values()), np.int32)
        self.sizes = np.zeros(ids.max() + 2, np.int64)  # the last one stands for unknown ids
        self.sizes[ids] = [len(t) for t in self.ranks]
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words seen before the last change of caches; those seen again move back
        # Memory of finished queries goes back to the system, since workers stay alive beside later stages.
        self.db = duckdb.connect(config={"threads": 1, "allocator_flush_threshold": "1MB"})

    @cache
    def prepare_merges(self) -> None:
        """Store all pairs that make a token; only encoding needs them."""
        a, b, ids = [], [], []
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    a.append(left), b.append(right), ids.append(rank)
        self._store("merges", a=np.array(a, np.int32), b=np.array(b, np.int32), id=np.array(ids, np.int64))

    @cache
    def prepare_vocabulary(self) -> None:
        """Store the tokens, with one character per byte; only decoding needs them."""
        ids = np.array(list(self.ranks.values()), np.int32)
        self._store("vocabulary", id=ids, piece=[t.decode("latin-1") for t in self.ranks])

    def _store(self, name: str, **columns) -> None:
        """Copy columns into a table of the task's own database."""
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of words that are not tokens themselves."""
        half = LONG_WORD // 2
        # A last piece shorter than half would lie within the one before it.
        starts = [range(0, max(len(w) - half, 1), half) for w in words]
        merged = iter(self._merge_short([w[a : a + LONG_WORD] for w, at in zip(words, starts) for a in at]))
        return [self._spliced(w, [(a, min(a + LONG_WORD, len(w)), next(merged)) for a in at]) for w, at in zip(words, starts)]

    def _common_token(self, left: tuple, right: tuple) -> tuple[int, int] | None:
        """Index in both pieces (start, end, tokens) of the first token that they share."""
        # A token at the same place with the same id.
        a, b = ((start + np.cumsum(self.sizes[t]) - self.sizes[t]) * len(self.sizes) + t for start, _, t in (left, right))
        _, i, j = np.intersect1d(a, b, return_indices=True)
        return (i[0], j[0]) if len(i) else None

    def _spliced(self, word: bytes, pieces: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
        """Tokens of the word that the pieces cover; neighbours without a common token are merged anew as one wider piece."""
        while None in (joints := [self._common_token(a, b) for a, b in zip(pieces, pieces[1:])]):
            wider, k = [], 0
            while k < len(pieces):
                start, end, _ = pieces[k]
                last = k
                # At least twice as long, so that few rounds are enough.
                while last < len(joints) and (joints[last] is None or k < last and pieces[last][1] < 2 * end - start):
                    last += 1
                wider.append(pieces[k : last + 1])
                k = last + 1
            spans = [(w[0][0], w[-1][1]) for w in wider if len(w) > 1]
            merged = iter(self._merge_stepwise([word[a:b] for a, b in spans]))
            pieces = [w[0] if len(w) == 1 else (w[0][0], w[-1][1], next(merged)) for w in wider]
        cuts = [(0, 0), *joints]
        ends = [*(i for i, _ in joints), None]
        return np.concatenate([tokens[start:end] for (_, _, tokens), (_, start), end in zip(pieces, cuts, ends)])

    def _merge_short(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of words of up to LONG_WORD bytes."""
        self.prepare_merges()
        lengths = np.array([len(w) for w in words], np.int32)
        tokens = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        self._store("short_words", word=np.arange(len(words), dtype=np.int32), tokens=pa.ListArray.from_arrays(offsets, tokens))
        lists = self.db.sql(MERGE_WORDS).to_arrow_table()["tokens"].combine_chunks()
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    def _merge_stepwise(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of words of any length, merging one rank after the other."""
        lengths = np.array([len(w) for w in words])
        tokens = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        self._store("long_words", word=np.repeat(np.arange(len(words), dtype=np.int32), lengths), pos=np.arange(len(tokens)), token=tokens)
        before, now = -1, len(tokens)
        while before != now:
            self.db.execute(MERGE_STEP)
            before, now = now, self.db.sql("SELECT count(*) FROM long_words").fetchall()[0][0]
        rows = self.db.sql("SELECT word, token FROM long_words ORDER BY word, pos").to_arrow_table()
        word, token = rows["word"].to_numpy(), rows["token"].to_numpy()
        return [token[np.searchsorted(word, i) : np.searchsorted(word, i, "right")] for i in range(len(words))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [self.pattern.findall(t) for t in texts]
        found = set().union(*split)
        new, pending = found.difference(self.words), []
        if len(self.words) + len(new) > WORDS_KEPT // 2:
            self.older, self.words, new = self.words, {}, found
        for w in new:
            known = self.older.get(w)
            rank = self.ranks.get(w.encode()) if known is None else None
            if known is not None:
                self.words[w] = known
            elif rank is not None:
                self.words[w] = rank.to_bytes(4, "little")
            else:
                pending.append(w)
        for w, ids in zip(pending, self._merge([w.encode() for w in pending]) if pending else ()):
            self.words[w] = ids.astype("<i4").tobytes()
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Bytes that each list of ids stands for."""
        self.prepare_vocabulary()
        flat = ids.flatten().fill_null(-1)
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        self.db.register("coded", pa.table({"pos": np.arange(len(flat)), "id": flat}))
        decoded = (self.db.sql(DECODE).fetchall()[0][0] or "").encode("latin-1")
        self.db.unregister("coded")
        known = flat.to_numpy()
        sizes = self.sizes[np.where((known >= 0) & (known < len(self.sizes)), known, -1)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        return [decoded[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _coder(ranks: str, pattern: str) -> BytePairCoder:
    return BytePairCoder(ranks, pattern)


def _portions(sizes: np.ndarray):
    """Ranges of rows whose sizes add up to about TEXTS_AT_ONCE; a larger row stands alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > TEXTS_AT_ONCE:
            yield start, i
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def byte_pair_ids(text: Column, ranks: str, pattern: str) -> Column:
    """Token ids (array of int) of each whole text; null and empty texts have none."""

    def encode(texts: pa.Array) -> pa.Array:
        coder, texts = _coder(ranks, pattern), [t or "" for t in texts.to_pylist()]
        coded = [ids for a, b in _portions(np.array([len(t) for t in texts])) for ids in coder.encode(texts[a:b])]
        offsets = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(coded), "<i4")))

    # Marked so that Spark encodes once even where several expressions use the ids.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def byte_pair_round_trip(text: Column, ranks: str, pattern: str) -> Column:
    """Struct of tokens, the ids of a text packed as little-endian 32-bit integers, and decoded, the bytes they stand for."""

    def code(texts: pa.Array) -> pa.Array:
        coder, done = _coder(ranks, pattern), [pa.array([], CODED)]
        for a, b in _portions(4 * pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)):
            packed = coder.encode([t or "" for t in texts.slice(a, b - a).to_pylist()])
            offsets = np.concatenate([[0], np.cumsum([len(c) // 4 for c in packed])]).astype(np.int32)
            decoded = coder.decode(pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), "<i4"))))
            done.append(pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())], fields=list(CODED)))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(done)

    return F.arrow_udf(code, "struct<tokens:binary,decoded:binary>")(text)


def byte_pair_bytes(ids: Column, ranks: str, pattern: str) -> Column:
    """Bytes (binary) that token ids stand for; null counts as no ids.  An id outside the vocabulary stands for nothing."""

    def decode(lists: pa.Array) -> pa.Array:
        coder = _coder(ranks, pattern)
        sizes = 4 * lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array([t for a, b in _portions(sizes) for t in coder.decode(lists.slice(a, b - a))], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)
