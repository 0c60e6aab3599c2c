"""Conform documents and staged records to the listings schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import variant
from lotledger.functions.dates import parse_strict_date
from lotledger.functions.rules import first_failure_message
from lotledger.operators.keyed import latest_per_key
from lotledger.operators.layout import evaluate_once, union_all
from lotledger.plans.models import with_model_normalized
from lotledger.schemas import LISTING_FIELDS, LISTING_KEY, LISTINGS
from lotledger.sites import Site

# Sort order for the versions of a staged listing record, oldest first.
VERSION_ORDER = ["transformed_at", "change_id"]

_SOURCE_FIELDS = [field for field in LISTING_FIELDS if field != "model_normalized"]


def first_violation(
    columns: Sequence[str], parse_failures: Mapping[str, Column]
) -> Column:
    """Return the name of the first column that violates a listings constraint or is flagged by ``parse_failures``."""
    violations, rules = LISTINGS.violations, []
    for column in columns:
        rules += [
            (checks[column], column)
            for checks in (violations, parse_failures)
            if column in checks
        ]
    return first_failure_message(*rules)


def conform(
    documents: Mapping[Site, DataFrame], rules: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each document into the listing key, the ``keep`` columns, stage, error and the listing fields.

    ``stage`` is 'transform' if parsing fails and 'load' if a value violates a constraint. In both
    cases ``error`` holds the reason and all fields are null; otherwise stage and error are null.
    """
    extracted_df = union_all(
        _parse_and_validate_fields(site, df, keep) for site, df in documents.items()
    )
    typed_df = extracted_df.selectExpr(
        *LISTING_KEY,
        *keep,
        "CASE WHEN transform_error IS NOT NULL THEN 'transform' WHEN error IS NOT NULL THEN 'load' END AS stage",
        "error",
        *[
            f"IF(error IS NULL, {LISTINGS.typed(field)}, NULL) AS {field}"
            for field in _SOURCE_FIELDS
        ],
    )
    return with_model_normalized(typed_df, rules).selectExpr(
        *LISTING_KEY, *keep, "stage", "error", *LISTING_FIELDS
    )


def _parse_and_validate_fields(
    site: Site, documents: DataFrame, keep: Sequence[str]
) -> DataFrame:
    bodies = documents.select(*LISTING_KEY, *keep, "document")
    violation = first_violation(
        _SOURCE_FIELDS, {"mileage": F.col("mileage_unreadable")}
    )
    result_columns = ["transform_error", "error", *_SOURCE_FIELDS]
    validated_df = (
        site.extract(bodies.withColumn("url", site.listing_url()))
        .withColumn("error", F.coalesce("transform_error", violation))
        .selectExpr(*LISTING_KEY, *keep, *result_columns)
    )
    return evaluate_once(validated_df, *result_columns)


def with_violation(changes: DataFrame) -> DataFrame:
    """Add ``violation`` to staged listing records: the first column that fails validation, or null."""
    parse_failures = {
        "listing_id": changes["listing_id"].isNull(),
        "auction_end_date": parse_strict_date("auction_end_date").isNull(),
        "listing_details_raw": changes["listing_details_raw"].isNotNull()
        & ~variant.is_json("listing_details_raw"),
    }
    violation = first_violation(
        ["source_site", "listing_id", *_SOURCE_FIELDS], parse_failures
    )
    return evaluate_once(changes.withColumn("violation", violation), "violation")


def valid_changes(validated_df: DataFrame) -> DataFrame:
    """Return the records with no violation, renamed and cast to match the listings schema."""
    return validated_df.filter("violation IS NULL").selectExpr(
        "change_id",
        "source_site",
        "listing_id AS source_listing_id",
        *[f"TRY_{LISTINGS.typed(field)} AS {field}" for field in _SOURCE_FIELDS],
        "transformed_at",
    )


def latest_valid_changes(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each listing, ignoring any newer invalid versions."""
    return latest_per_key(valid_changes(validated_df), LISTING_KEY, VERSION_ORDER)
