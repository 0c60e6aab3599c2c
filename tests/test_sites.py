"""Test that each site's rules use that site's configuration. All documents are synthetic."""

from __future__ import annotations

from datetime import date

from lotledger.plans import index
from lotledger.plans.conform import conform
from lotledger.plans.models import built_in_rules
from lotledger.schemas import INDEX_PAGES
from lotledger.sites import HtmlSite, JsonSite
from tests.helpers import make_df, collect_tuples, write_table
from tests.samples import group, make_index_page, item, page, payload

OVERSEAS_SITE = HtmlSite(
    "overseas",
    "far.example",
    min_year=1990,
    country="NZL",
    excluded_categories=("vans",),
    time_zone="Pacific/Auckland",
)


def documents(spark, site, bodies_by_id):
    ddl = "source_site string, source_listing_id string, document string"
    return make_df(spark, ddl, [(site.name, *entry) for entry in bodies_by_id.items()])


def test_html_site_eligibility_uses_configured_year_country_and_categories(spark):
    bodies_by_id = {
        "1989-old": page(country="NZL"),
        "1994-abroad": page(),
        "1994-boat": page(country="NZL", groups=group("Category", "Boats")),
        "1994-van": page(country="NZL", groups=group("Category", "Vans")),
    }
    assert collect_tuples(
        OVERSEAS_SITE.judge(documents(spark, OVERSEAS_SITE, bodies_by_id)),
        "source_listing_id",
        "reason",
    ) == [
        ("1989-old", "year before 1990"),
        ("1994-abroad", "listing outside NZL"),
        ("1994-boat", None),
        ("1994-van", "excluded category: Vans"),
    ]


def test_html_site_uses_configured_host_and_time_zone(spark):
    conformed_df = conform(
        {OVERSEAS_SITE: documents(spark, OVERSEAS_SITE, {"1994-a": page()})},
        built_in_rules(spark),
    )
    assert collect_tuples(conformed_df, "url", "auction_end_date") == [
        ("https://far.example/listing/1994-a/", date(2026, 6, 16))
    ]

    items = [
        item("elsewhere"),
        item("") | {"url": "https://far.example/listing/1994-a/"},
    ]
    candidates_df = index.candidates(
        make_df(
            spark,
            INDEX_PAGES.ddl,
            [make_index_page(1, 1, items, source_site="overseas")],
        ),
        OVERSEAS_SITE,
    )
    assert collect_tuples(candidates_df, "source_listing_id", "auction_end_date") == [
        ("1994-a", date(2026, 6, 15)),
        (None, None),
    ]


def test_json_site_uses_configured_exclusions(spark):
    site = JsonSite(
        "strict", "strict.example", excluded_models=(), excluded_makes=("varnholt",)
    )
    evaluated_df = site.judge(
        documents(
            spark, site, {"a": payload(), "b": payload(make="Kestrune", model="Kart")}
        )
    )
    assert collect_tuples(evaluated_df, "source_listing_id", "reason") == [
        ("a", "excluded make: Varnholt"),
        ("b", None),
    ]
