"""Extract fields from JSON listing payloads.

:func:`with_payload` parses each payload once into ``status``, ``listing`` and ``stats``. A missing
key becomes SQL NULL, while a JSON null stays a variant null. The other transforms add the columns
listed in their docstrings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import variant
from lotledger.functions.dates import written_date
from lotledger.functions.rules import first_failure_message, offending_value_rule
from lotledger.functions.vehicles import extract_mileage
from lotledger.operators.layout import evaluate_once

# Listing object keys retained as details; the first five are text fields.
TEXT_DETAIL_KEYS = (
    "engine",
    "transmission_details",
    "exterior_color",
    "interior_color",
    "title_status",
)
DETAIL_KEYS = (*TEXT_DETAIL_KEYS, "highlighted_points", "sections")
VEHICLE_KEYS = (
    "make",
    "model",
    "year",
    "mileage",
    "mileage_text",
    "vin",
    "transmission",
)

# Auction statuses by outcome, and the source's transmission codes.
_SOLD_STATUSES = ("sold", "sold_after")
_UNSOLD_STATUSES = ("reserve_not_met", "canceled")
_AUTOMATIC, _MANUAL = 1, 2


def with_payload(
    documents: DataFrame, listing_keys: Iterable[str] = VEHICLE_KEYS + DETAIL_KEYS
) -> DataFrame:
    """Parse ``document`` and add ``status``, ``listing`` (with the given keys), ``stats`` and an ``is_json`` flag."""
    schema = f"""struct<
        status: variant,
        listing: {variant.build_object_schema(listing_keys)},
        stats: struct<sale_amount: variant, current_bid: struct<amount: variant>, auction_end: variant>>"""
    parsed_df = evaluate_once(
        documents.withColumn("whole", variant.parse_json("document")), "whole"
    )
    typed_df = evaluate_once(
        parsed_df.withColumn("payload", variant.get("whole", shape=schema)), "payload"
    )
    return typed_df.selectExpr(
        *documents.columns, "payload.*", "whole IS NOT NULL AS is_json"
    )


def first_missing_key(keys: Iterable[str]) -> Column:
    """Return the first of ``keys`` missing from the listing object, or null if all are present."""
    return first_failure_message(*[(f"listing.{key} IS NULL", key) for key in keys])


def with_vehicle(payloads: DataFrame) -> DataFrame:
    """Add make, model_raw, year, mileage, tmu, vin, transmission, mileage_error and mileage_unreadable.

    Mileage provided only as text is unverified by the source, so it is flagged as tmu (true mileage unknown).
    """
    mileage_df = payloads.withColumns(
        {
            "mileage_given": variant.is_present("listing.mileage"),
            "mileage_text": variant.as_string("listing.mileage_text"),
        }
    )
    has_mileage = mileage_df["mileage_given"]
    text = mileage_df["mileage_text"]
    mileage = variant.as_whole("listing.mileage")
    transmission_code = variant.as_number("listing.transmission")
    return mileage_df.withColumns(
        {
            "make": variant.as_label("listing.make"),
            "model_raw": variant.as_label("listing.model"),
            "year": variant.as_whole("listing.year"),
            "mileage": F.when(has_mileage, mileage).otherwise(
                extract_mileage(F.lower(text), "miles?")
            ),
            "tmu": ~has_mileage & text.isNotNull(),
            "vin": variant.as_label("listing.vin"),
            "transmission": F.when(transmission_code == _AUTOMATIC, "automatic").when(
                transmission_code == _MANUAL, "manual"
            ),
            "mileage_error": F.when(
                ~has_mileage
                & text.isNull()
                & variant.is_present("listing.mileage_text"),
                "Could not parse mileage",
            ),
            "mileage_unreadable": has_mileage & mileage.isNull(),
        }
    )


def with_sale(payloads: DataFrame) -> DataFrame:
    """Add sale_price, sold, auction_end_date and sale_error. A missing sale amount falls back to the last bid."""
    amount = F.expr("IF(is_variant_null(stats.sale_amount), NULL, stats.sale_amount)")
    sale_df = payloads.withColumns(
        {
            "amount": F.coalesce(amount, "stats.current_bid.amount"),
            "status_text": variant.as_string("status"),
        }
    )
    status = sale_df["status_text"]
    fields = {
        "sale_price": variant.as_whole("amount"),
        "sold": F.when(status.isin(*_SOLD_STATUSES), True).when(
            status.isin(*_UNSOLD_STATUSES), False
        ),
        "auction_end_date": written_date(variant.as_string("stats.auction_end")),
    }
    error = first_failure_message(
        ("amount IS NULL", "Could not parse sale price"),
        (
            "sold IS NULL",
            offending_value_rule(
                "Could not parse sold status: ", F.coalesce(status, F.lit("None"))
            ),
        ),
        ("auction_end_date IS NULL", "Could not parse auction end date"),
    )
    return sale_df.withColumns(fields).withColumn("sale_error", error)


def with_details(payloads: DataFrame) -> DataFrame:
    """Add missing_key and listing_details_raw: the detail fields as JSON, or null if any key is missing."""
    details = F.to_json(F.struct(*[f"listing.{key}" for key in DETAIL_KEYS]))
    validated_df = payloads.withColumn("missing_key", first_missing_key(DETAIL_KEYS))
    return validated_df.withColumn(
        "listing_details_raw", F.when(validated_df["missing_key"].isNull(), details)
    )


def with_detail_columns(payloads: DataFrame) -> DataFrame:
    """Add a column for each text detail, and highlight_count."""
    text_columns = {
        key: variant.as_string(f"listing.{key}") for key in TEXT_DETAIL_KEYS
    }
    highlights = variant.get("listing.highlighted_points", shape="array<variant>")
    return payloads.withColumns(
        {**text_columns, "highlight_count": F.array_size(highlights)}
    )
