"""Parse crawled index pages, which list completed auctions, into listing candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import variant
from lotledger.functions.text import empty_to_null, strip
from lotledger.operators.layout import evaluate_once, union_all
from lotledger.sites import SITES, Site

PAGE_KEY = ["run_id", "page"]
CANDIDATE_FIELDS = ["source_listing_id", "title", "auction_end_date"]


def page_profile(pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Return the state, item count, and first and last item references of each distinct page."""

    def profile_site(site: Site) -> DataFrame:
        ref_key = site.index_format.ref_key
        first_ref, last_ref = (
            variant.as_label(F.expr(f"try_element_at(items, {pos}).{ref_key}"))
            for pos in (1, -1)
        )
        return _with_items(site.own(pages), site, [ref_key]).select(
            *PAGE_KEY,
            "source_site",
            "state",
            F.array_size("items").alias("item_count"),
            first_ref.alias("first_ref"),
            last_ref.alias("last_ref"),
        )

    return union_all(map(profile_site, sites)).distinct()


def read_items(pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Explode distinct pages into one row per item, replacing status and body with state, pos and CANDIDATE_FIELDS.

    The candidate fields are null for invalid items. A page whose state is not 'ok' has no items and
    yields one row with a null pos. Deduplication runs last to avoid shuffling page bodies.
    """
    return union_all(_site_items(site.own(pages), site) for site in sites).distinct()


def candidates(pages: DataFrame, site: Site) -> DataFrame:
    """Return every item on a site's parseable pages as a candidate with a ``valid`` flag."""
    items = (
        read_items(pages, [site])
        .filter("pos IS NOT NULL")
        .withColumn("url", site.listing_url())
    )
    valid_sql = "source_listing_id IS NOT NULL AS valid"
    return items.selectExpr(
        *PAGE_KEY,
        "pos",
        valid_sql,
        "source_listing_id",
        "url",
        "title",
        "auction_end_date",
    )


def listing_url(sites: Sequence[Site]) -> Column:
    """Build the canonical listing URL for whichever of ``sites`` matches the row's source_site."""
    return F.coalesce(
        *[
            F.when(F.col("source_site") == site.name, site.listing_url())
            for site in sites
        ]
    )


def _with_items(pages: DataFrame, site: Site, item_keys: Sequence[str]) -> DataFrame:
    """Add ``items``, with the JSON values of ``item_keys``, and ``state``: 'failed', 'invalid', 'empty' or 'ok'."""
    list_key = site.index_format.list_key
    items = variant.parse_json(
        "body", f"struct<{list_key}: array<{variant.build_object_schema(item_keys)}>>"
    )[list_key]
    if site.index_format.list_is_optional:
        null_list_struct = F.expr(f"struct(string(NULL) AS {list_key})")
        items = F.coalesce(
            items,
            F.when(
                variant.parse_json("body", f"struct<{list_key}: string>")
                == null_list_struct,
                F.array(),
            ),
        )
    state = F.expr(f"""CASE WHEN array_size(items) > 0 THEN 'ok'
                 WHEN array_size(items) = 0 THEN 'empty'
                 WHEN {site.answered} THEN 'invalid'
                 ELSE 'failed' END""")
    parsed_df = pages.withColumn("items", F.when(F.expr(site.answered), items))
    return evaluate_once(parsed_df, "items").withColumn("state", state)


def _site_items(pages: DataFrame, site: Site) -> DataFrame:
    ref_key = site.index_format.ref_key
    end_key = site.index_format.end_key
    page_columns = [*pages.drop("status", "body").columns, "state"]
    parsed_df = _with_items(pages, site, [ref_key, "title", end_key])
    items = parsed_df.selectExpr(
        *page_columns, "posexplode_outer(items) AS (pos, item)"
    ).withColumns(
        {
            "source_listing_id": site.index_listing_id(f"item.{ref_key}"),
            "title": strip(empty_to_null(variant.as_string("item.title"))),
            "auction_end_date": site.index_end_date(f"item.{end_key}"),
            "undated": variant.is_blank(f"item.{end_key}"),
        }
    )
    valid_sql = (
        "source_listing_id IS NOT NULL AND (undated OR auction_end_date IS NOT NULL)"
    )
    fields = [
        f"IF({valid_sql}, {field}, NULL) AS {field}" for field in CANDIDATE_FIELDS
    ]
    return evaluate_once(
        items.selectExpr(*page_columns, "pos + 1 AS pos", *fields), "source_listing_id"
    )
