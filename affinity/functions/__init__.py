"""Column expressions shared by the operators; all are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from affinity.functions.expr import (
    hashtags,
    keyword_match,
    parse_int64,
    space_tokens,
    trailing_zeros64,
    usable_brand,
    utf16_length,
)

__all__ = [
    "hashtags",
    "keyword_match",
    "parse_int64",
    "space_tokens",
    "trailing_zeros64",
    "usable_brand",
    "utf16_length",
]
