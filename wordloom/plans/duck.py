"""SQL fragments that state the tokenizer and the UTF-8 decoder in DuckDB.

They let a job's reference SQL say exactly what the Spark job computes.
DuckDB's ``decode`` rejects invalid UTF-8, so the decoder splits the hex
form of the bytes into well-formed sequences, maximal truncated
sequences and single stray bytes, and replaces all but the first kind by
U+FFFD, as the Unicode standard recommends.
"""

from __future__ import annotations

_C = "[89AB][0-9A-F]"  # a continuation byte, 80..BF
# Well-formed UTF-8 sequences, as hex (Unicode Table 3-7).
_WELL_FORMED = "|".join(
    [
        "[0-7][0-9A-F]",
        f"(C[2-9A-F]|D[0-9A-F]){_C}",
        f"E0[AB][0-9A-F]{_C}",
        f"(E[1-9A-C]|E[EF]){_C}{_C}",
        f"ED[89][0-9A-F]{_C}",
        f"F0(9[0-9A-F]|[AB][0-9A-F]){_C}{_C}",
        f"F[1-3]{_C}{_C}{_C}",
        f"F48[0-9A-F]{_C}{_C}",
    ]
)
# Truncated prefixes of those sequences, longest first, then any single byte.
_TRUNCATED = "|".join(
    [
        f"F0(9[0-9A-F]|[AB][0-9A-F]){_C}",
        f"F[1-3]{_C}{_C}",
        f"F48[0-9A-F]{_C}",
        "E0[AB][0-9A-F]",
        f"(E[1-9A-C]|E[EF]){_C}",
        "ED[89][0-9A-F]",
        "F0(9[0-9A-F]|[AB][0-9A-F])",
        f"F[1-3]{_C}",
        "F48[0-9A-F]",
        "[0-9A-F]{2}",
    ]
)


def decode(col: str) -> str:
    """DuckDB expression: BLOB column decoded as UTF-8 with U+FFFD for invalid bytes."""
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN try(decode({col})) IS NOT NULL THEN decode({col}) "
        f"ELSE array_to_string(list_transform(regexp_extract_all(hex({col}), '{_WELL_FORMED}|{_TRUNCATED}'), "
        f"lambda x: CASE WHEN regexp_full_match(x, '{_WELL_FORMED}') THEN decode(unhex(x)) ELSE '�' END), '') END)"
    )


def lower(expr: str) -> str:
    """DuckDB expression: full Unicode lower case (U+0130 becomes i + U+0307 as in Spark)."""
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def tokens(expr: str) -> str:
    """DuckDB expression: the word tokens of a string, as a list (null for null)."""
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL "
        f"WHEN {expr} = '' OR regexp_matches({expr}, '^\\W+\\w') "
        f"THEN list_concat([''], regexp_extract_all({expr}, '\\w+')) "
        f"ELSE regexp_extract_all({expr}, '\\w+') END)"
    )


def distinct_lines(cols: str = "topic, partition, \"offset\", timestamp, key, value") -> str:
    """DuckDB relation: one row per record of line_records (copies are identical rows)."""
    return f"(SELECT DISTINCT {cols} FROM line_records)"


def line_tokens_cte(**extra: str) -> str:
    """CTEs ``recs`` (decoded records with token lists) and ``toks`` (one row per token).

    Each keyword argument adds a column ``name = expression over line_records``.
    """
    in_recs = "".join(f", {expr} AS {name}" for name, expr in extra.items())
    in_toks = "".join(f", {name}" for name in extra)
    return (
        f"recs AS (SELECT partition, \"offset\", timestamp{in_recs}, {tokens(lower(decode('value')))} AS ws "
        f"FROM {distinct_lines()}), "
        f"toks AS (SELECT partition, \"offset\", timestamp{in_toks}, unnest(ws) AS word FROM recs)"
    )
