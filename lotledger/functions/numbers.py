"""Column expressions for parsing numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import extract_first_match


def extract_integer_text(text: Column | str) -> Column:
    """Extract the sign and digits of an integer string, ignoring surrounding whitespace; null for other text."""
    return extract_first_match(text, r"(?U)^\s*([+-]?[0-9]+)\s*\z")


def parse_integer(text: Column | str) -> Column:
    """Parse an integer string as a bigint; null on invalid input or overflow."""
    return extract_integer_text(text).try_cast("bigint")


def parse_digits(digits: Column | str) -> Column:
    """Parse digits with optional comma separators as a bigint; null on overflow."""
    # Cast through decimal because, unlike the integer cast, it accepts non-ASCII digits.
    return F.replace(digits, F.lit(",")).try_cast("decimal(38,0)").try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a numeric string as an exact decimal; null for anything else, including 'nan' and 'inf'."""
    return text.try_cast("decimal(38,18)")
