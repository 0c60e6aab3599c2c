"""Parse site1 listing pages using a DOM tree built with the standard library's HTML parser."""

from __future__ import annotations

import json
import re
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser

from tests.row_model import values
from tests.row_model.values import get_nested, first, first_matching_label, fold

_VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)
_EXCLUDED_CATEGORIES = (
    "aircraft, all-terrain vehicles, boats, charity & non-profit, go-karts, hot rods, military vehicles, "
    "minibikes & scooters, motorcycles, parts, projects, race cars, rvs & campers, service vehicles, "
    "side-by-sides, tractors, trains, wheels"
).split(", ")


class Node:
    def __init__(self, name, parent=None, attributes=(), data=""):
        self.name = name
        self.data = data
        self.children = []
        self.attributes = {key: value or "" for key, value in attributes}
        self.ancestors = [parent, *parent.ancestors] if parent else []
        if parent:
            parent.children.append(self)

    def is_a(self, selectors):
        classes = set(self.attributes.get("class", "").split())
        parsed_selectors = [selector.split(".") for selector in selectors.split()]
        return any(
            name in ("", self.name) and classes >= set(required)
            for name, *required in parsed_selectors
        )

    def find(self, selectors):
        matches = []
        for child in self.children:
            matches += [child] * child.is_a(selectors) + child.find(selectors)
        return matches

    def up(self, selectors):
        return first(node for node in self.ancestors if node.is_a(selectors))

    @property
    def only_text(self):
        if self.name == "#text":
            return self.data
        return self.children[0].only_text if len(self.children) == 1 else ""

    @property
    def text(self):
        return " ".join(
            node.data.strip() for node in self.find("#text") if node.data.strip()
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("#root")
        self.open_text = None

    def handle_starttag(self, tag, attrs):
        node, self.open_text = Node(tag, self.current, attrs), None
        if tag not in _VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        self.open_text = None
        if closed_node := (
            self.current if self.current.name == tag else self.current.up(tag)
        ):
            self.current = closed_node.ancestors[0]

    def handle_comment(self, data):
        self.open_text = None
        Node("#comment", self.current)

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        if self.current.name in ("script", "style"):
            self.current.data += data
        else:
            self.open_text = self.open_text or Node("#text", self.current)
            self.open_text.data += data


@cache
def fragments(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.root

    groups = []
    for node in root.find("strong.group-title-label"):
        group = node.up("button.group-title") or node.up("a.group-link")
        groups.append(
            (node.text, group.text.removeprefix(node.text).strip() if group else "")
        )
    heading = first(
        node for node in root.find("strong") if "Listing Details" in node.only_text
    )
    details_container = heading and heading.up("div.item")
    details_list = details_container and first(details_container.find("ul"))
    bid_node = first(node for node in root.find("#text") if "Winning Bid" in node.data)
    bid_row = bid_node and bid_node.up("tr")
    end_date_node = first(
        root.find("span.date.date-localize span.info-value.noborder-tiny.date-localize")
    )
    meta = first(
        node
        for node in root.find("meta")
        if node.attributes.get("name") == "parsely-title"
    )
    return {
        "scripts": [
            node.data
            for node in root.find("script")
            if node.attributes.get("type") == "application/ld+json"
        ],
        "meta_title": meta and meta.attributes.get("content"),
        "groups": [pair for pair in groups if pair[1]],
        "details": (
            [node.text for node in details_list.find("li")] if details_list else []
        ),
        "country": first(node.text for node in root.find("span.show-country-name"))
        or None,
        "availability": first(
            node.text for node in root.find(".listing-available-info")
        ),
        "bid_row": bid_row and bid_row.text,
        "has_date_tag": end_date_node is not None,
        "end_timestamp": end_date_node
        and end_date_node.attributes.get("data-timestamp"),
    }


def get_group_values(page, group_name):
    return [value for name, value in page["groups"] if name == group_name]


def product(page):
    scripts = [values.parse_json(script) for script in page["scripts"]]
    records = [
        record
        for script in scripts
        for record in (script if isinstance(script, list) else [script])
    ]
    product_record = first(
        record for record in records if get_nested(record, "@type") == "Product"
    )
    name = values.string(get_nested(product_record, "name")) or None
    title_match = re.search(r"\d{4}\s+.+", name or page["meta_title"] or "")
    return {
        "record": product_record,
        "has_product": product_record is not None,
        "product_name": name,
        "title": title_match and title_match[0].strip(),
    }


def _find_detail_line(page, pattern):
    return first(line for line in page["details"] if re.search(pattern, line, re.I))


def mileage(page):
    line = _find_detail_line(page, r"\b(mile|miles|tmu|unknown)\b")
    miles = values.odometer(line or "", "miles")
    tmu = line is None or any(
        word in line.lower() for word in ("tmu", "unknown", "miles shown")
    )
    parse_failed = not tmu if miles is None else values.int64_or_none(miles) is None
    return {
        "line": line,
        "mileage": values.int64_or_none(miles),
        "tmu": tmu,
        "error": "Could not parse mileage" if parse_failed else None,
    }


def chassis(page):
    vin_match = re.search(
        r"(?i)chassis:\s*([a-hj-npr-z0-9]+)", _find_detail_line(page, "^chassis:") or ""
    )
    shifter_pattern = r"\b(column|floor|console|dash)-?shift(ed)?\b.*\b(\w+-)?speed\b.*\b(manual|automatic)\b"
    line = _find_detail_line(
        page, rf"\b(transmission|transaxle|gearbox)\b|{shifter_pattern}"
    )
    transmission = line and ("manual" if re.search("(?i)manual", line) else "automatic")
    return {
        "vin": vin_match and vin_match[1].upper(),
        "transmission_line": line,
        "transmission": transmission,
    }


def parse_sale(page):
    if offer_price := get_nested(product(page)["record"], "offers", "price"):
        is_decimal = re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", str(offer_price)
        )
        price = int(Decimal(str(offer_price))) if is_decimal else None
    else:
        bid_match = re.search(r"\$[\d,]+", page["bid_row"] or "")
        price = (
            values.parse_integer(re.sub(r"\D", "", bid_match[0])) if bid_match else None
        )
    availability = page["availability"] or ""
    sold = first_matching_label(
        [("Bid to" in availability, False), ("Sold for" in availability, True)]
    )
    end_date = values.epoch_to_date(values.parse_integer(page["end_timestamp"]))
    error = first_matching_label(
        [
            (values.int64_or_none(price) is None, "Could not parse sale price"),
            (sold is None, "Could not parse sold status"),
            (not page["has_date_tag"], "Could not find sale date"),
            (not page["end_timestamp"], "Sale date missing data-timestamp"),
            (end_date is None, "Could not parse sale date"),
        ]
    )
    return {
        "sale_price": values.int64_or_none(price),
        "sold": sold,
        "auction_end_date": end_date,
        "error": error,
    }


def rejection(listing_id, html):
    page = fragments(html)
    year = values.slug_year(listing_id)
    return first_matching_label(
        [
            (year is None, "listing ID year missing"),
            ((year or 0) < 1946, "year before 1946"),
            (page["country"] != "USA", "listing outside US"),
            ("withdrawn" in (page["availability"] or "").lower(), "listing withdrawn"),
            *[
                (fold(value) in _EXCLUDED_CATEGORIES, f"excluded category: {value}")
                for value in get_group_values(page, "Category")
            ],
        ]
    )


def fields(listing_id, html):
    """Return the parsed listing fields, with the first parse failure under 'error'."""
    page = fragments(html)
    mileage_fields = mileage(page)
    sale_fields = parse_sale(page)
    row = mileage_fields | chassis(page) | sale_fields
    row |= {
        "year": values.slug_year(listing_id),
        "make": first(get_group_values(page, "Make")),
        "model_raw": first(get_group_values(page, "Model")),
        "listing_details_raw": json.dumps(page["details"]),
    }
    row["error"] = first_matching_label(
        [
            (
                not product(page)["has_product"],
                "No valid Product JSON-LD found in listing HTML",
            ),
            (not page["details"], "Could not parse listing details"),
            (row["year"] is None, "Could not parse year from listing ID"),
            (row["make"] is None, "Could not find 'Make' group"),
            (True, mileage_fields["error"]),
            (row["vin"] is None, "Could not parse VIN"),
            (True, sale_fields["error"]),
            (row["transmission"] is None, "Could not parse Transmission"),
        ]
    )
    return row
