"""Column expressions: text decoding, tokenizing and byte encodings."""

from wordloom.functions.codec import decode_long, encode_long, encode_utf8, long_value_ok
from wordloom.functions.text import (
    TOKEN_PATTERN,
    case_tokens,
    decode_utf8,
    is_utf8,
    lowercase,
    tokenize,
    word_tokens,
)

__all__ = [
    "TOKEN_PATTERN",
    "case_tokens",
    "decode_long",
    "decode_utf8",
    "encode_long",
    "encode_utf8",
    "is_utf8",
    "long_value_ok",
    "lowercase",
    "tokenize",
    "word_tokens",
]
