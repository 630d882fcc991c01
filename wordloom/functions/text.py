"""Text columns: UTF-8 decoding, lower-casing and the word tokenizer.

The tokenizer reproduces Java's ``String.split("\\W+")`` on a line:

* word characters are ASCII letters, digits and underscore;
* a line that starts with separators yields one empty token first;
* trailing empty tokens are dropped, so separators alone yield nothing;
* an empty line yields a single empty token;
* a null line yields null, which explodes to no rows.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of word characters, plus a zero-width match at the start of a line
# that begins with separators followed by a word (the leading empty token).
TOKEN_PATTERN = r"\w+|\A(?=\W++\w)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8; each maximal invalid byte run becomes U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def lowercase(c: Column | str) -> Column:
    """Locale-neutral full Unicode lower case (U+212A -> k, U+0130 -> i + U+0307)."""
    return F.lower(_col(c))


def tokenize(c: Column | str) -> Column:
    """Split a string column into its ordered array of word tokens."""
    c = _col(c)
    return F.when(c == F.lit(""), F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)
    )


def word_tokens(value: Column | str) -> Column:
    """Tokens of a binary record value as the word count sees them: decoded, lower-cased, split."""
    return tokenize(lowercase(decode_utf8(value)))


def case_tokens(value: Column | str) -> Column:
    """Tokens of a binary record value with case preserved: decoded, then split."""
    return tokenize(decode_utf8(value))
