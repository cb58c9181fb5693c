"""Scalar column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_brand(brand: Column) -> Column:
    """True for a brand a report can group on: not NULL, not the empty string
    and not exactly one space. Nothing is trimmed, so two spaces survive."""
    return brand.isNotNull() & ~brand.isin("", " ")


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the Basic
    Multilingual Plane counts 2, as in Java strings."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2)).cast("long")


def space_tokens(text: Column) -> Column:
    """Split on the single space character only; runs of spaces give empty
    tokens and other white space stays inside tokens."""
    return F.split(text, " ", -1)


def hashtags(text: Column) -> Column:
    """Array of the space-split tokens that start with '#', kept exactly."""
    return F.filter(space_tokens(text), lambda t: t.startswith("#"))


def keyword_match(text: Column, keywords: Sequence[str]) -> Column:
    """Case-insensitive whole-token match against any keyword; an empty
    keyword list matches every row."""
    words = sorted({k.lower() for k in keywords})
    if not words:
        return F.lit(True)
    return F.arrays_overlap(
        space_tokens(F.lower(text)), F.array(*[F.lit(w) for w in words])
    )


def parse_int64(line: Column) -> Column:
    """Signed 64-bit integer from a text line, or NULL.

    Leading and trailing space characters are removed; the rest must be an
    optional sign and decimal digits (leading zeros allowed) whose value
    fits a long. Decimals, exponents, hex and words give NULL.
    """
    body = F.trim(line, F.lit(" "))
    # \A and \z anchor at the very start and end, so "12\n" is rejected.
    return F.when(body.rlike(r"\A[+-]?[0-9]+\z"), body.try_cast("long"))


def trailing_zeros64(x: Column) -> Column:
    """Trailing zero bits of the 64-bit two's-complement value; 0 for 0.

    Uses the binary string so that no arithmetic can overflow on the
    smallest long."""
    b = F.bin(x)
    return F.when(x == 0, F.lit(0)).otherwise(
        (F.length(b) - F.length(F.rtrim(b, F.lit("0")))).cast("int")
    )
