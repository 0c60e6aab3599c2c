"""Vehicle attribute parsers shared by all sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.numbers import parse_digits
from lotledger.functions.text import extract_first_match, strip


def mileage_pattern(unit_pattern: str) -> str:
    """Build a regex matching an odometer reading such as '48,200' or '57k' followed by ``unit_pattern``."""
    return r"(?U)(\d{1,3}(?:,\d{3})*|\d+)(k)?\s+" + unit_pattern + r"\b"


def extract_mileage(text: Column, unit_pattern: str) -> Column:
    """Extract the first odometer reading followed by ``unit_pattern`` from lowercased text; null if there is none."""
    pattern = mileage_pattern(unit_pattern)
    multiplier = F.when(F.regexp_extract(text, pattern, 2) == "k", 1000).otherwise(1)
    return F.try_multiply(parse_digits(extract_first_match(text, pattern)), multiplier)


def slug_year(listing_id: Column | str) -> Column:
    """Extract the leading model year from a listing slug such as '1994-make-model'; null if there is none."""
    return parse_digits(extract_first_match(listing_id, r"(?U)^(\d{4})(?:-|\z)"))


def vin_key(vin: Column | str) -> Column:
    """Normalize a VIN or chassis number for use as a vehicle key; null for truncated values and placeholders."""
    return extract_first_match(F.upper(strip(vin)), r"^([A-Z0-9]{7,})\z")
