"""Normalization and search helpers for user-entered and scraped text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim and Java's \s only handle ASCII whitespace, but scraped text also has non-breaking spaces.
_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_WHITE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(text, _WHITE_SPACE_RUN, " "))


def fold(text: Column | str) -> Column:
    """Normalize whitespace and lowercase the text, for comparing makes, models and terms."""
    return F.lower(normalize_whitespace(text))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first match of ``pattern``, or null."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def find_first(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies ``predicate``, or null."""
    return F.get(F.filter(values, predicate), 0)


def delimit_tokens(text: Column | str) -> Column:
    """Mark token boundaries so that ``contains`` performs a case-insensitive whole-token search.

    A newline is inserted wherever a token may start and a tab wherever one may end, that is, at
    both ends and around each character other than an ASCII letter or digit. Whitespace-normalized
    text contains neither delimiter, so ``delimit_tokens(normalized).contains(delimit_tokens(token))``
    finds 'K7' in '(k7)' but not in 'K7i', without compiling a regex per row and token.
    """
    delimited = F.regexp_replace(text, "[^A-Za-z0-9]", "\t$0\n")
    return F.lower(F.concat(F.lit("\n"), delimited, F.lit("\t")))
