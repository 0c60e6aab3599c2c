"""Crawl reports on retries, repeated listings, frequent URLs and payload schema drift."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import variant
from lotledger.operators.keyed import aggregate
from lotledger.operators.ordered import with_running_aggregates
from lotledger.plans import index
from lotledger.schemas import LISTING_KEY
from lotledger.sites import SITES, Site
from lotledger.sources.scratch import stage

# JSON paths of the payload objects to profile, keyed by their label in the report.
_PROFILED_OBJECTS = {"root": "$", "listing": "$.listing", "stats": "$.stats"}
_SPAN_AGGREGATES = (
    "sum(documents) AS documents",
    "min(first_at) AS first_at",
    "max(last_at) AS last_at",
)
# Pre-aggregate sketches into this many groups so that no single task merges every partition's sketch.
_SKETCH_GROUPS = 256


def retry_report(attempts: DataFrame) -> DataFrame:
    """Summarize failure streaks and recovery for each listing with at least one failed attempt."""
    history = attempts.selectExpr(
        *LISTING_KEY,
        "attempted_at",
        "attempt_id",
        "document_bytes IS NOT NULL AS succeeded",
    )
    # Attempts with the same number of prior successes form one failure streak plus the success that ends it.
    numbered = with_running_aggregates(
        history,
        LISTING_KEY,
        ["attempted_at", "attempt_id"],
        sums={"streak": "int(succeeded)"},
    )
    streaks = aggregate(
        numbered,
        [*LISTING_KEY, "streak"],
        "count(*) AS tries",
        "count_if(NOT succeeded) AS failed",
        "min(attempted_at) AS began_at",
        "min(attempted_at) FILTER (WHERE succeeded) AS ended_at",
    )
    return aggregate(
        streaks,
        LISTING_KEY,
        "sum(tries) AS attempts",
        "sum(failed) AS failures",
        "max(failed) AS longest_streak",
        "sum(IF(ended_at IS NULL, failed, 0)) AS open_streak",
        "min(began_at) AS first_attempt_at",
        "min(ended_at) FILTER (WHERE failed > 0) AS recovered_at",
    ).filter("failures > 0")


def sightings(pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Count each listing's appearances on parseable index pages and the changes to its title and end date."""
    order_by = ["fetched_at", "run_id", "page", "pos"]
    items = index.read_items(pages, sites).filter("source_listing_id IS NOT NULL")
    tracked_cols = {"title": "title_changes", "auction_end_date": "date_changes"}
    lagged = with_running_aggregates(
        items.select(*LISTING_KEY, *order_by, *tracked_cols),
        LISTING_KEY,
        order_by,
        previous=list(tracked_cols),
    )
    return aggregate(
        lagged,
        LISTING_KEY,
        "count(*) AS sightings",
        "count(DISTINCT run_id) AS runs",
        "min(fetched_at) AS first_seen_at",
        "max(fetched_at) AS last_seen_at",
        *[
            f"count_if(previous IS NOT NULL AND {column} IS DISTINCT FROM previous.{column}) AS {counter}"
            for column, counter in tracked_cols.items()
        ],
        f"max_by(title, struct({', '.join(order_by)})) AS last_title",
    )


def frequent_urls(responses: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find URLs whose fraction of all responses is at least ``min_support``, using single-pass frequent-item sketches.

    The frequency error is less than ``min_support / 4``, so no URL above the threshold is missed and none
    below half the threshold is reported.
    """
    max_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    urls = responses.selectExpr(
        f"spark_partition_id() % {_SKETCH_GROUPS} AS sketch_group",
        "substring_index(substring_index(url, '?', 1), '#', 1) AS address",
    )
    sketches = aggregate(
        urls,
        ["sketch_group"],
        f"approx_top_k_accumulate(address, {max_tracked}) AS sketch",
        "count(*) AS rows",
    )
    merged = aggregate(
        sketches,
        [F.lit("all")],
        f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
        "sum(rows) AS rows",
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (address, responses)"
    )
    estimates = merged.selectExpr(top_k_expr, "rows AS total_responses")
    return estimates.filter(f"responses >= {0.75 * min_support} * total_responses")


def key_profile(documents: DataFrame) -> DataFrame:
    """Return document counts and first and last timestamps per JSON key and value type, including 'absent'.

    This avoids cross joining documents with all keys. If the earliest or latest document lacks a key, its
    timestamp is that key's first or last absence. Only the keys of those two documents therefore need to
    be checked against the others, and absence counts are derived by subtraction.
    """
    parsed = documents.withColumn("payload", F.try_parse_json("document"))
    agg_exprs = [
        "count(*) AS documents",
        "min(created_at) AS first_at",
        "max(created_at) AS last_at",
    ]
    # Many documents share the same keys and types, so pre-aggregate to one row per distinct schema.
    schemas = stage(
        aggregate(parsed, [_typed_keys("payload").alias("present")], *agg_exprs)
    )

    tracked_keys = schemas.selectExpr(
        "array_union(min_by(present.key, first_at), max_by(present.key, last_at))"
    ).scalar()
    absent_expr = "transform(array_except(watched, present.key), key -> struct(key AS key, 'absent' AS json_type))"
    entries = schemas.withColumn("watched", tracked_keys).selectExpr(
        "*", f"inline(concat(present, {absent_expr}))"
    )
    key_stats = stage(aggregate(entries, ["key", "json_type"], *_SPAN_AGGREGATES))
    profile = key_stats.filter("json_type != 'absent'").unionByName(
        _missing_key_stats(key_stats, schemas)
    )
    return profile.select("key.*", "json_type", "documents", "first_at", "last_at")


def _typed_keys(payload: Column | str) -> Column:
    """Return an array of (key, json_type) structs, where key is (parent, key_name)."""

    def extract_keys(parent: str, path: str) -> Column:
        entries = F.coalesce(
            F.map_entries(variant.get(payload, path, "map<string, variant>")), F.array()
        )
        return F.transform(
            entries,
            lambda entry: F.struct(
                F.struct(
                    F.lit(parent).alias("parent"), entry["key"].alias("key_name")
                ).alias("key"),
                variant.type_name(entry["value"]).alias("json_type"),
            ),
        )

    return F.concat(
        *[extract_keys(parent, path) for parent, path in _PROFILED_OBJECTS.items()]
    )


def _missing_key_stats(key_stats: DataFrame, schemas: DataFrame) -> DataFrame:
    per_key = aggregate(
        key_stats,
        ["key"],
        "sum(documents) FILTER (WHERE json_type != 'absent') AS present",
        "min(first_at) FILTER (WHERE json_type = 'absent') AS first_at",
        "max(last_at) FILTER (WHERE json_type = 'absent') AS last_at",
    )
    return (
        per_key.withColumn(
            "span",
            schemas.selectExpr(f"struct({', '.join(_SPAN_AGGREGATES)})").scalar(),
        )
        .filter("present < span.documents")
        .selectExpr(
            "key",
            "'absent' AS json_type",
            "span.documents - present AS documents",
            "coalesce(first_at, span.first_at) AS first_at",
            "coalesce(last_at, span.last_at) AS last_at",
        )
    )
