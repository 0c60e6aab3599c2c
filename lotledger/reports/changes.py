"""Impact analysis of actual and proposed changes to the stored listings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lotledger.functions.text import fold
from lotledger.operators.keyed import aggregate
from lotledger.operators.layout import union_all
from lotledger.operators.ordered import with_running_aggregates
from lotledger.plans import conform
from lotledger.schemas import LISTING_FIELDS, LISTING_KEY
from lotledger.sites import Site


def detect_field_drift(
    listings: DataFrame, documents: Mapping[Site, DataFrame], rules: DataFrame
) -> DataFrame:
    """Return one row per stored field that reprocessing the raw document would change, with both values as strings."""
    fields = [field for field in LISTING_FIELDS if field != "listing_details_raw"]
    row_expr = f"struct({', '.join(fields)})"
    rebuilt = (
        conform.conform(documents, rules)
        .filter("stage IS NULL")
        .selectExpr(*LISTING_KEY, f"{row_expr} AS fresh")
    )
    stack_args = ", ".join(
        f"'{field}', string(stored.{field}), string(fresh.{field})" for field in fields
    )
    return (
        listings.selectExpr(*LISTING_KEY, f"{row_expr} AS stored")
        .join(rebuilt, LISTING_KEY)
        .selectExpr(
            *LISTING_KEY,
            f"stack({len(fields)}, {stack_args}) AS (column_name, stored_value, fresh_value)",
        )
        .filter("stored_value IS DISTINCT FROM fresh_value")
    )


def price_corrections(changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Return valid staged changes whose price or sale status differs from the previous version or the stored row."""
    valid = conform.valid_changes(conform.with_violation(changes))
    versions = valid.select(
        *LISTING_KEY, *conform.VERSION_ORDER, "sale_price", "sold"
    ).distinct()
    changed_keys = changes.selectExpr(
        "source_site", "listing_id AS source_listing_id"
    ).distinct()
    stored = listings.join(changed_keys, LISTING_KEY, "left_semi")
    # The stored row has a null version timestamp, so it sorts before its listing's staged versions.
    history = union_all([versions, stored.select(*LISTING_KEY, "sale_price", "sold")])
    return (
        with_running_aggregates(
            history, LISTING_KEY, conform.VERSION_ORDER, previous=["sale_price", "sold"]
        )
        .filter("sale_price != previous.sale_price OR sold != previous.sold")
        .selectExpr(
            "change_id",
            *LISTING_KEY,
            "transformed_at",
            "previous.sale_price AS old_price",
            "sale_price AS new_price",
            "previous.sold AS old_sold",
            "sold AS new_sold",
        )
    )


def rescreen(
    documents: Mapping[Site, DataFrame], exclusion_terms: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the raw documents that the exclusion terms would reject, with the reason and a ``loaded`` flag."""
    screened_values = union_all(
        site.screened_values(df).selectExpr(
            *LISTING_KEY, "posexplode(screened) AS (place, found)"
        )
        for site, df in documents.items()
    )
    excluded = screened_values.select(
        "*", "found.applies_to", fold("found.value").alias("term")
    ).join(
        exclusion_terms.select("applies_to", fold("term").alias("term")),
        ["applies_to", "term"],
        "left_semi",
    )
    reasons = aggregate(
        excluded,
        LISTING_KEY,
        "min_by(concat('excluded ', applies_to, ': ', found.value), place) AS reason",
    )
    loaded_keys = listings.selectExpr(*LISTING_KEY, "true AS loaded")
    return reasons.join(loaded_keys, LISTING_KEY, "left").fillna(False, ["loaded"])
