"""Determine which index items a discover request reaches and which listings it saves.

A request paginates from page 1, newest auction first. It stops before the first page that is
missing or not 'ok', or right after the first item that is older than its cutoff or reaches its
limit. All requests are processed together: whether a page is reached is derived from running totals
over the preceding pages, so even a long backfill is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.operators.keyed import aggregate
from lotledger.operators.ordered import with_running_aggregates
from lotledger.plans import index
from lotledger.plans.index import PAGE_KEY
from lotledger.schemas import LISTING_KEY
from lotledger.sites import SITES, Site

REQUEST_KEY = ["run_id", "source_site"]
# Stop reasons that mean pagination ended before the request was complete.
ABORTED_STATES = ("failed", "invalid", "missing")
# Saves are applied in this order, both within and across requests.
_SAVE_ORDER = "requested_at, run_id, page, pos"

_OUTCOME_SQL = """
    CASE WHEN pos IS NULL THEN NULL
         WHEN source_listing_id IS NULL THEN 'invalid'
         WHEN auction_end_date IS NULL THEN 'undated'
         WHEN auction_end_date < cutoff THEN 'stale'
         ELSE 'saved' END"""


def requested_items(
    requests: DataFrame, pages: DataFrame, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Return the page items of routed discover requests, each with the ``outcome`` it would have if reached.

    The outcome is 'invalid', 'undated', 'stale' or 'saved', or null for the placeholder row of a non-'ok' page.
    """
    options = requests.select(*REQUEST_KEY, "requested_at", "cutoff", "row_limit")
    items = index.read_items(pages.filter("page >= 1").drop("fetched_at"), sites)
    return items.join(options, REQUEST_KEY).selectExpr(
        "* EXCEPT (cutoff)", f"{_OUTCOME_SQL} AS outcome"
    )


def aggregate_page_stats(items: DataFrame, *extra_agg_exprs: str) -> DataFrame:
    """Summarise each page for pagination: its state, valid item positions and first stale position."""
    return aggregate(
        items,
        [*PAGE_KEY, "state", "row_limit"],
        "sort_array(collect_list(pos) FILTER (WHERE outcome != 'invalid')) AS valid_at",
        "min(pos) FILTER (WHERE outcome = 'stale') AS stale_at",
        *extra_agg_exprs,
    )


def reached_pages(page_stats: DataFrame) -> DataFrame:
    """Return the pages reached, including a final non-'ok' page, with ``last_pos`` if pagination stops within one."""
    running_sums = {
        "ok_before": "int(state = 'ok')",
        "valid_before": "array_size(valid_at)",
        "stale_before": "int(stale_at IS NOT NULL)",
    }
    return (
        with_running_aggregates(page_stats, ["run_id"], ["page"], sums=running_sums)
        .filter(
            "ok_before = page - 1 AND stale_before = 0 AND (row_limit IS NULL OR valid_before < row_limit)"
        )
        .selectExpr(
            *PAGE_KEY,
            "least(stale_at, get(valid_at, int(row_limit - valid_before - 1))) AS last_pos",
        )
    )


def filter_reached_items(
    items: DataFrame, page_bounds: DataFrame | None = None
) -> DataFrame:
    """Filter staged :func:`requested_items` output to the items that pagination reaches.

    Pass :func:`reached_pages` output as ``page_bounds`` if ``items`` is only a subset of the requests' items.
    """
    if page_bounds is None:
        page_bounds = reached_pages(aggregate_page_stats(items))
    return (
        items.join(page_bounds, PAGE_KEY)
        .filter("last_pos IS NULL OR pos <= last_pos")
        .drop("last_pos")
    )


def saves_per_listing(reached_items: DataFrame) -> DataFrame:
    """Compute ``saves``, ``first_save`` and ``last_save`` (with the final title and date) per saved listing."""
    return aggregate(
        reached_items.filter("outcome = 'saved'"),
        LISTING_KEY,
        "count(*) AS saves",
        f"min(struct({_SAVE_ORDER})) AS first_save",
        f"max(struct({_SAVE_ORDER}, title, auction_end_date)) AS last_save",
    )


def endings(requests: DataFrame, reached_items: DataFrame) -> DataFrame:
    """Add each request's item counts, its ``stop_reason`` and, if it aborted, the ``bad_page`` number."""
    counts = aggregate(
        reached_items,
        ["run_id"],
        "count_if(outcome != 'invalid') AS inspected",
        "count_if(outcome = 'saved') AS saved",
        "count_if(outcome IN ('invalid', 'undated')) AS failed",
        "count_if(outcome = 'stale') AS stale",
        "max(page) FILTER (WHERE state = 'ok') AS good_pages",
        "max(nullif(state, 'ok')) AS last_state",
    )
    stop_reason = """CASE WHEN stale > 0 THEN 'cutoff'
                          WHEN inspected >= row_limit THEN 'limit'
                          ELSE coalesce(last_state, 'missing') END AS stop_reason"""
    request_stats = requests.join(counts, "run_id", "left").fillna(
        0, ["inspected", "saved", "failed", "good_pages"]
    )
    bad_page = f"IF(stop_reason IN {ABORTED_STATES}, good_pages + 1, NULL) AS bad_page"
    return request_stats.selectExpr("*", stop_reason).selectExpr("*", bad_page)


def aggregate_listing_saves(
    requests: DataFrame, reached_items: DataFrame, new_listings: DataFrame
) -> DataFrame:
    """Return each request's counters and stop reason. ``new_listings`` holds the run_id of each first save."""
    return (
        endings(requests, reached_items)
        .join(
            aggregate(new_listings, ["run_id"], "count(*) AS newly_discovered"),
            "run_id",
            "left",
        )
        .fillna(0, ["newly_discovered"])
        .selectExpr(
            *REQUEST_KEY,
            "inspected",
            "newly_discovered",
            "saved - newly_discovered AS existing_or_updated",
            "failed",
            "stop_reason",
            "concat('request ', run_id, ' broke off at ', stop_reason, ' page ', bad_page) AS reason",
        )
    )


def build_rejects(reached_items: DataFrame) -> DataFrame:
    """Build reject records for invalid or undated items and for failed or invalid pages that stopped pagination."""
    return reached_items.filter(
        "outcome IN ('invalid', 'undated') OR state IN ('failed', 'invalid')"
    ).selectExpr(
        *LISTING_KEY,
        "'discover' AS stage",
        """concat(coalesce(outcome || ' item', state || ' page'), ': request ', run_id, ' page ', page,
                  coalesce(' position ' || pos, '')) AS reason""",
    )
