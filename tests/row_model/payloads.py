"""Parse site2 JSON listing payloads."""

from __future__ import annotations

import json

from tests.row_model import values
from tests.row_model.values import (
    ABSENT,
    get_nested,
    first,
    first_matching_label,
    fold,
    string,
)

_DETAIL_FIELDS = "engine transmission_details exterior_color interior_color title_status highlighted_points sections".split()
_SOLD_BY_STATUS = {
    "sold": True,
    "sold_after": True,
    "reserve_not_met": False,
    "canceled": False,
}


def _round_to_int64(value):
    return values.int64_or_none(values.parse_integer(value, round))


def _get_listing(payload):
    listing = get_nested(payload, "listing")
    return listing if isinstance(listing, dict) else {}


def vehicle(payload):
    get_field = _get_listing(payload).get
    use_mileage_text = get_field("mileage") is None and isinstance(
        get_field("mileage_text"), str
    )
    transmission_code = (
        get_field("transmission")
        if type(get_field("transmission")) in (int, float)
        else None
    )
    return {
        "make": values.label(get_field("make")),
        "model_raw": values.label(get_field("model")),
        "year": _round_to_int64(get_field("year")),
        "mileage": (
            values.int64_or_none(values.odometer(get_field("mileage_text"), "miles?"))
            if use_mileage_text
            else _round_to_int64(get_field("mileage"))
        ),
        "tmu": use_mileage_text,
        "vin": values.label(get_field("vin")),
        "transmission": first_matching_label(
            [(transmission_code == 1, "automatic"), (transmission_code == 2, "manual")]
        ),
    }


def parse_sale(payload):
    amount = first(
        [
            get_nested(payload, "stats", "sale_amount"),
            get_nested(payload, "stats", "current_bid", "amount", default=ABSENT),
        ]
    )
    status = string(get_nested(payload, "status"))
    end_date = values.parse_iso_date(get_nested(payload, "stats", "auction_end"))
    error = first_matching_label(
        [
            (amount is ABSENT, "Could not parse sale price"),
            (status not in _SOLD_BY_STATUS, f"Could not parse sold status: {status}"),
            (end_date is None, "Could not parse auction end date"),
        ]
    )
    return {
        "sale_price": _round_to_int64(amount),
        "sold": _SOLD_BY_STATUS.get(status),
        "auction_end_date": end_date,
        "error": error,
    }


def details(payload):
    listing = _get_listing(payload)
    missing_key = first(key for key in _DETAIL_FIELDS if key not in listing)
    highlights = listing.get("highlighted_points")
    return {
        "missing_key": missing_key,
        **{key: string(listing.get(key)) for key in _DETAIL_FIELDS[:5]},
        "highlight_count": len(highlights) if isinstance(highlights, list) else None,
        "listing_details_raw": (
            None
            if missing_key
            else json.dumps({key: listing[key] for key in _DETAIL_FIELDS})
        ),
    }


def rejection(listing_id, text):
    payload = values.parse_json(text)
    get_field = _get_listing(payload).get
    year = values.parse_integer(get_field("year"))
    return first_matching_label(
        [
            (get_field("is_not_car") is True, "listing marked not car"),
            (
                fold(get_field("model")) in ("kart", "replica", "golf cart", "custom"),
                f"excluded model: {get_field('model')}",
            ),
            (
                fold(get_field("make")) in ("military vehicle", "other"),
                f"excluded make: {get_field('make')}",
            ),
            (fold(get_nested(payload, "status")) == "canceled", "listing canceled"),
            (year is None, "listing year missing"),
            ((year or 0) < 1946, "year before 1946"),
        ]
    )


def fields(listing_id, text):
    """Return the parsed listing fields, with the first parse failure under 'error'."""
    payload = values.parse_json(text)
    listing = _get_listing(payload)
    row = vehicle(payload) | details(payload) | parse_sale(payload)
    has_invalid_mileage_text = listing.get("mileage") is None and not isinstance(
        listing.get("mileage_text"), str | None
    )
    row["error"] = first_matching_label(
        [
            (
                not isinstance(get_nested(payload, "listing"), dict),
                "Missing key: listing",
            ),
            *[
                (key not in listing, f"Missing key: {key}")
                for key in ("model", "mileage", "mileage_text")
            ],
            (has_invalid_mileage_text, "Could not parse mileage"),
            *[
                (key not in listing, f"Missing key: {key}")
                for key in ("make", "year", "vin")
            ],
            (True, row["error"]),
            (row["transmission"] is None, "Could not normalize transmission"),
            (row["missing_key"], f"Missing key: {row['missing_key']}"),
        ]
    )
    row["mileage_unreadable"] = (
        listing.get("mileage") is not None and row["mileage"] is None
    )
    return row
