"""Builders for sample documents and rows. All names, numbers and URLs are synthetic test data."""

from __future__ import annotations

import json
from datetime import date

from tests.helpers import june

API_URL = "https://site2.example/v2/autos/auctions"
OMIT = object()
JUNE_15_EPOCH_SECONDS = 1_781_524_800
DETAILS = (
    "Chassis: 0AB12CD34EF567890",
    "48,200 Miles",
    "Five-Speed Manual Transmission",
)


def group(label: str, value: str) -> str:
    return f'<button class="group-title"><strong class="group-title-label">{label}</strong> {value}</button>'


def page(
    *,
    price: object = 21500,
    script: str | None = None,
    details: tuple[str, ...] = DETAILS,
    groups: str = group("Make", "Varnholt") + group("Model", "Varnholt W2"),
    country: str = "USA",
    availability: str = "Sold for <strong>USD $21,500</strong>",
    end: str = f'<span class="date date-localize" data-timestamp="{JUNE_15_EPOCH_SECONDS}">on 6/15/26</span>',
    extra: str = "",
) -> str:
    """Build a site1 page. With the defaults, it passes eligibility checks and loads successfully."""
    product = {
        "@type": "Product",
        "name": "48k-Mile 1994 Varnholt W2",
        "offers": {"price": price},
    }
    details_html = "".join(f"<li>{line}</li>" for line in details)
    return f"""<html><head><meta name="parsely-title" content="Kept 1994 Varnholt W2 &amp; Trailer">
        <script type="application/ld+json">{json.dumps(product) if script is None else script}</script></head>
        <body>{extra}<div class="listing-available-info">{availability} {end}</div>{groups}
        <span class="show-country-name">{country}</span>
        <div class="item"><strong>Listing Details</strong><ul>{details_html}</ul></div>
        <table><tr><td>Winning Bid</td><td>USD $19,750 by someone</td></tr></table></body></html>"""


def payload(
    *, status: object = "sold", stats: dict | None = None, **listing: object
) -> str:
    """Build a site2 payload that is eligible and loads successfully by default. Pass OMIT to drop a key."""
    vehicle = {
        "make": "Varnholt",
        "model": "W2",
        "year": 1994,
        "mileage": 48200,
        "mileage_text": None,
    }
    vehicle |= {
        "vin": "0AB12CD34EF567890",
        "transmission": 2,
        "engine": "1.6-Liter Four",
        "title_status": "Clean",
    }
    vehicle |= {
        "transmission_details": "5-Speed",
        "exterior_color": "Red",
        "interior_color": None,
    }
    vehicle |= {
        "highlighted_points": ["Roof Rack"],
        "sections": {"story": "Text", "flaws": [{"note": None}]},
    }
    default_stats = {
        "sale_amount": 21500,
        "current_bid": {"amount": 21000},
        "auction_end": "2026-06-15T23:30:00-07:00",
    }
    return json.dumps(
        _drop_omitted(
            {
                "status": status,
                "listing": _drop_omitted(vehicle | listing),
                "stats": _drop_omitted(default_stats | (stats or {})),
            }
        )
    )


def _drop_omitted(entries: dict) -> dict:
    return {key: value for key, value in entries.items() if value is not OMIT}


def make_stored_row(row_id: int, site: str, listing_id: str, **columns: object) -> dict:
    """Build a row valid for any of the four stored tables. Each table uses only the columns in its schema."""
    row = {
        "id": row_id,
        "source_site": site,
        "source_listing_id": listing_id,
        "url": f"https://{site}.example/{listing_id}",
    }
    row |= dict.fromkeys(
        ["discovered_at", "last_seen_at", "created_at", "updated_at"], june(1)
    )
    row |= {"raw_html": page(), "raw_json": payload(), "processed": False}
    row |= {
        "make": "Varnholt",
        "model_raw": "W2",
        "year": 1994,
        "tmu": False,
        "sale_price": 20000,
        "sold": True,
    }
    return row | {"auction_end_date": date(2026, 6, 1)} | columns


def make_staged_change(
    change_id: int, listing_id: str | None = "staged", **columns: object
) -> dict:
    """Build a valid staged listing record."""
    row = make_stored_row(0, "site1", "") | {
        "change_id": change_id,
        "listing_id": listing_id,
        "transformed_at": june(2),
    }
    return row | {"auction_end_date": "2026-06-01"} | columns


def fetch(fetch_id: int, listing_id: str, body: str | None, **columns: object) -> dict:
    row = {
        "fetch_id": fetch_id,
        "source_site": "site1",
        "source_listing_id": listing_id,
        "url": "",
        "status": 200,
    }
    return row | {"body": body, "fetched_at": june(2)} | columns


def make_response(
    visit_id: int, seq: int, listing_id: str | None, body: str | None, **columns: object
) -> dict:
    row = {
        "visit_id": visit_id,
        "seq": seq,
        "source_listing_id": listing_id,
        "url": f"{API_URL}/{listing_id}?a=1",
    }
    return row | {"status": 200, "body": body, "captured_at": june(2)} | columns


def request(
    run_id: int, site: str | None, command: str | None, **columns: object
) -> dict:
    row = {
        "run_id": run_id,
        "source_site": site,
        "command": command,
        "scrape_date": date(2026, 6, 1),
    }
    return row | {"requested_at": june(20)} | columns


def item(
    listing_id: str, end: object = JUNE_15_EPOCH_SECONDS, title: object = "A title"
) -> dict:
    """Build a site1 index item."""
    return {
        "url": f"https://site1.example/listing/{listing_id}/",
        "title": title,
        "timestamp_end": end,
    }


def make_index_page(
    run_id: int,
    page_number: int,
    items: list | str | None,
    site: str = "site1",
    **columns: object,
) -> dict:
    """Build a landed index page row from a list of items or a raw response body."""
    body = (
        json.dumps({"items" if site == "site1" else "auctions": items})
        if isinstance(items, list)
        else items
    )
    row = {
        "run_id": run_id,
        "page": page_number,
        "source_site": site,
        "status": 200,
        "body": body,
    }
    return row | {"fetched_at": june(20)} | columns
