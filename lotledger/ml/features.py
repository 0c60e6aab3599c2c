"""Bag-of-tokens features for listings and candidates.

Tokens are hashed into features, so there is no vocabulary to fit or broadcast, and a null value or
an unseen make simply contributes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import variant
from lotledger.functions.text import extract_first_match, fold
from lotledger.functions.vehicles import slug_year
from lotledger.plans.models import with_canonical_model

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def _tokens(**exprs: str) -> Column:
    """Build one 'name=value' token per non-null SQL expression."""
    tokens_sql = ", ".join(f"'{name}=' || ({expr})" for name, expr in exprs.items())
    return F.expr(f"array_compact(array({tokens_sql}))")


def _prefixed_tokens(prefix: Column, values: Column) -> Column:
    tokens = F.transform(values, lambda value: F.concat(prefix, value))
    return F.coalesce(F.array_compact(tokens), F.array())


def _extract_words(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(F.upper(text_column)), F.lit(_WORD_PATTERN), 0)


def _steps(name: str, expr: str, start: int, stop: int, step: int) -> Column:
    """Thermometer-encode a number as one token per threshold reached, so a linear model can fit a smooth curve."""
    return _prefixed_tokens(
        F.lit(f"{name}>="),
        F.expr(f"filter(sequence({start}, {stop}, {step}), mark -> {expr} >= mark)"),
    )


def _condition_tokens() -> Column:
    return F.concat(
        _tokens(
            site="source_site",
            tmu="tmu",
            transmission="transmission",
            no_mileage="mileage IS NULL",
        ),
        _steps("mileage", "mileage", 10_000, 250_000, 10_000),
    )


def with_outcome_tokens(listings: DataFrame) -> DataFrame:
    """Add ``tokens`` for predicting whether a listing sells. Price information is excluded."""
    return listings.withColumn(
        "tokens",
        F.concat(
            _condition_tokens(), _prefixed_tokens(F.lit("make="), F.array(fold("make")))
        ),
    )


def with_price_tokens(listings: DataFrame, rules: DataFrame, cutoff: date) -> DataFrame:
    """Add ``tokens`` for predicting the sale price. The quarter is capped at that of the day before ``cutoff``."""
    details = F.try_parse_json("listing_details_raw")
    lines = F.coalesce(
        *[
            variant.get(details, path, "array<string>")
            for path in ("$", "$.highlighted_points")
        ]
    )
    # Skip lines with long numbers: these are mileages and chassis numbers, which are unique to a listing.
    equipment = F.transform(
        F.filter(lines, lambda line: ~line.rlike(r"(?i)\d{3}|miles")),
        lambda line: fold(line),
    )
    tokens = F.concat(
        _condition_tokens(),
        _tokens(
            make="make_key",
            model="make_key || '/' || model",
            quarter=f"trunc(least(auction_end_date, date_sub(DATE '{cutoff}', 1)), 'quarter')",
        ),
        _steps("year", "year", 1930, 2040, 5),
        _prefixed_tokens(
            F.expr("'word=' || make_key || '/'"), _extract_words("model_raw")
        ),
        _prefixed_tokens(F.lit("equipment="), equipment),
    )
    return with_canonical_model(listings, rules).withColumn("tokens", tokens)


def with_title_tokens(candidates: DataFrame) -> DataFrame:
    """Add ``tokens`` from the fields available before a fetch: the title, the listing id and the site."""
    title_year = extract_first_match("title", r"\b((?:18|19|20)\d\d)\b")
    year_columns = {
        "slug_year": slug_year("source_listing_id"),
        "title_year": title_year,
    }
    tokens = F.concat(
        _tokens(slug="source_site || '/' || (slug_year IS NULL)"),
        _steps("year", "coalesce(slug_year, int(title_year), 2000)", 1926, 2026, 10),
        _prefixed_tokens(F.lit("word="), _extract_words("title")),
        _prefixed_tokens(
            F.lit("word="),
            F.regexp_extract_all("source_listing_id", F.lit("(?<=^|-)[a-z]+(?=-)"), 0),
        ),
    )
    return candidates.withColumns(year_columns).withColumn("tokens", tokens)
