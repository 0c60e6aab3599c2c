"""Tests for HTML parsing. The malformed pages are synthetic test data."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.sites.html_attributes import extra_attributes
from lotledger.sites.html_scan import scan_pages
from tests.helpers import collect, make_df
from tests.row_model import pages
from tests.samples import group, page

_HTML_FRAGMENTS = [
    *[
        "<div class='item'>",
        "</div>",
        "<ul>",
        "</UL>",
        "<li>",
        "</li>",
        "<tr>",
        "</tr>",
        "<br>",
        "<p/>",
        "</span>",
    ],
    *[
        "<strong>",
        "</strong>",
        "<strong>Listing Details</strong>",
        "Winning Bid",
        " text ",
        "&nbsp;",
        "a &amp; b",
        "1 < 2",
    ],
    *[
        '<span class="show-country-name x">',
        "<B CLASS=listing-available-info>",
        "</b>",
        "<a href=/x/>",
        "</a>",
    ],
    *[
        '<span class="date date-localize" data-timestamp="1"</span>',
        '<span title="a>b" class="date-localize">',
    ],
    *[
        "<!-- <li> -->",
        "<script>'<li>'</script>",
        '<script type="application/ld+json">{}</script>',
        "<style>a{}</style>",
    ],
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=40).map("".join))
def test_scan_matches_stdlib_parser_for_arbitrary_nesting(html):
    expected = pages.fragments(html)
    del expected["groups"]
    assert expected.items() <= scan_pages([html])[0].items()


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text("<>/!-='\" &#;ascript \n", max_size=60))
def test_scan_handles_malformed_html(html):
    assert scan_pages([html])[0]["details"] == []


def test_scan_handles_truncation_at_any_offset():
    html = page(extra="<!-- <span class='show-country-name'>Hidden</span> -->")
    countries = {
        result["country"]
        for result in scan_pages(html[:end] for end in range(len(html)))
    }
    assert countries <= {None, "U", "US", "USA", "USA<"}


def test_scan_handles_oversized_numeric_character_reference():
    assert scan_pages([page(country="&#" + "9" * 5000 + ";")])[0]["country"] == "\ufffd"


def test_scan_extracts_fields_at_end_of_deeply_nested_page():
    assert scan_pages(["<div><p>text</i>" * 50_000 + page()])[0]["country"] == "USA"


def test_extra_attributes(spark):
    detail_lines = (
        "40-Liter Fuel Tank",
        "327ci V8",
        "Refinished in Harbor Red",
        "Plum Leather Upholstery",
        "Clean Ohio Title",
    )
    seller_html = (
        '<div class="item"><strong>Private Party or Dealer</strong>: Dealer</div>'
    )
    documents = {
        "stated": page(
            details=(*detail_lines, "All-Wheel Drive"),
            groups=group("Category", "Convertibles"),
            extra=seller_html,
        ),
        "unclosed": page(
            details=("1.3-Liter Triple<li>Fjord Gray Paint<li>Oat Cloth Upholstery",)
        ),
        "silent": page(),
    }
    rows = collect(
        extra_attributes(
            make_df(
                spark, "source_listing_id string, document string", documents.items()
            )
        )
    )
    assert {key: tuple(values) for key, *values in map(dict.values, rows)} == {
        "stated": (
            "327ci V8",
            "all-wheel drive",
            "convertible",
            "Harbor Red",
            "Plum",
            "clean",
            "dealer",
        ),
        "unclosed": ("1.3-Liter Triple", None, None, "Fjord Gray", "Oat", None, None),
        "silent": (None,) * 7,
    }


@pytest.mark.parametrize(
    ("content", "counts"),
    [
        ("<a><b>Listing Details</b></a>", True),
        ("<b> Listing Details ", True),
        (" <b>Listing Details</b>", False),
        ("<a><b>Listing Details</b> </a>", False),
        ("<b>Listing Details</b><br>", False),
        ("<i></i><b>Listing Details</b>", False),
        ("<b>Listing Details<!-- --></b>", False),
    ],
)
def test_details_heading_allows_only_single_child_wrappers(content, counts):
    html = f"<div class=item><strong>{content}</strong><ul><li>line</li></ul></div>"
    assert (
        scan_pages([html])[0]["details"]
        == pages.fragments(html)["details"]
        == ["line"] * counts
    )
