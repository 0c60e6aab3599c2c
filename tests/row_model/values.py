"""Parsing and normalization helpers for text, JSON, numbers and dates."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta

ABSENT = object()


def fold(text):
    return " ".join(text.lower().split()) if isinstance(text, str) else None


def first(values):
    """Return the first non-None value, or None if there is none."""
    return next((value for value in values if value is not None), None)


def first_matching_label(cases):
    """Return the first non-None label whose condition is true, given (condition, label) pairs."""
    return first(label for condition, label in cases if condition)


def parse_json(text):
    """Parse strict JSON, returning ABSENT for invalid input."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return ABSENT


def get_nested(value, *keys, default=None):
    for key in keys:
        if not isinstance(value, dict) or key not in value:
            return default
        value = value[key]
    return value


def string(value):
    return value if isinstance(value, str) else None


def label(value):
    return str(value) if type(value) in (str, int) else None


def parse_integer(value, round_func=int):
    """Convert a number or integer string to an unbounded int, returning None for other input."""
    if type(value) in (int, float):
        return round_func(value)
    return (
        int(value) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", string(value) or "") else None
    )


def int64_or_none(number):
    return number if number is not None and -(2**63) <= number < 2**63 else None


def epoch_to_date(seconds):
    try:
        return date(1970, 1, 1) + timedelta(days=seconds // 86400)
    except (TypeError, OverflowError):
        return None


def parse_iso_date(text):
    try:
        return datetime.fromisoformat(text).date()
    except (TypeError, ValueError):
        return None


def odometer(text, unit_pattern):
    match = re.search(
        r"(\d{1,3}(?:,\d{3})*|\d+)(k)?\s+" + unit_pattern + r"\b", text.lower()
    )
    return match and int(re.sub(",", "", match[1])) * (1000 if match[2] else 1)


def slug_year(listing_id):
    prefix = listing_id.partition("-")[0]
    return int(prefix) if len(prefix) == 4 and prefix.isdecimal() else None


def matching_rules(rules, make, model):
    make, model = fold(make), fold(model) or ""

    def contains_whole_token(token):
        offsets = [i for i in range(len(model)) if model.startswith(token, i)]
        boundary_chars = [model[:i][-1:] + model[i + len(token) :][:1] for i in offsets]
        return any(not re.search("[a-z0-9]", chars) for chars in boundary_chars)

    matches = [
        rule
        for rule in rules
        if fold(rule["make"]) == make and contains_whole_token(rule["token"].lower())
    ]
    return sorted(matches, key=lambda rule: rule["rule_id"])


def normalize_model(rules, make, model):
    return first(
        rule["model_normalized"] for rule in matching_rules(rules, make, model)
    )
