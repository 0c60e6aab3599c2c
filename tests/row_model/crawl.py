"""Reference implementation of request routing, index page parsing and fetch log processing."""

from __future__ import annotations

from collections import defaultdict
from operator import itemgetter
from urllib.parse import parse_qs, urljoin, urlsplit

from tests.helpers import read_rows
from tests.row_model import values
from tests.row_model.values import ABSENT, get_nested, first, first_matching_label

API_URL = "https://site2.example/v2/autos/auctions"
LISTING_URL_TEMPLATES = {
    "site1": "https://site1.example/listing/{}/",
    "site2": "https://site2.example/auctions/{}",
}
_LIMIT_FIELDS = {
    "discover": "max_candidates",
    "ingest-discovered": "batch_size",
    "transform-discovered": "batch_size",
}

get_listing_key = itemgetter("source_site", "source_listing_id")


def group_rows(rows, key, sort_key=None):
    groups = defaultdict(list)
    for row in sorted(rows, key=sort_key) if sort_key else rows:
        groups[key(row)].append(row)
    return groups


def distinct(folder, table, *key_columns):
    return list(
        {
            itemgetter(*key_columns)(row): row for row in read_rows(folder, table)
        }.values()
    )


def requests(folder, command=None):
    """Return all routed requests, or only the valid requests for `command` if it is given."""
    routed = []
    for row in read_rows(folder, "run_requests"):
        is_single_listing = row["command"] in ("ingest", "transform", "run")
        error = first_matching_label(
            [
                (row["source_site"] not in LISTING_URL_TEMPLATES, "unknown source"),
                (
                    not is_single_listing and row["command"] not in _LIMIT_FIELDS,
                    "unknown command",
                ),
                (
                    is_single_listing and not row["source_listing_id"],
                    "listing id required",
                ),
            ]
        )
        limit = row.get(_LIMIT_FIELDS.get(row["command"]))
        options = {
            "job": f"{row['source_site']}:{row['command']}",
            "cutoff": (
                (row["scrape_date"] or row["requested_at"].date())
                if row["command"] == "discover"
                else None
            ),
            "row_limit": limit,
            "idle": limit is not None and limit <= 0,
        }
        routed.append(
            row | {"error": error} | (dict.fromkeys(options) if error else options)
        )
    return [
        row
        for row in routed
        if command is None or (row["command"] == command and not row["error"])
    ]


def _is_successful_response(site, row):
    return row["body"] is not None and 200 <= (row["status"] or 0) < (
        400 if site == "site1" else 300
    )


def index_pages(folder):
    pages = []
    for row in distinct(folder, "index_pages", "run_id", "page"):
        site, body = row["source_site"], values.parse_json(row["body"])
        items = get_nested(body, "items" if site == "site1" else "auctions")
        if site == "site1" and isinstance(body, dict) and items is None:
            items = []
        state = first_matching_label(
            [
                (not _is_successful_response(site, row), "failed"),
                (not isinstance(items, list), "invalid"),
                (items, "ok"),
                (True, "empty"),
            ]
        )
        items = items if state == "ok" else []
        refs = [
            values.label(get_nested(item, "url" if site == "site1" else "id"))
            for item in items
        ] or [None]
        page = row | {
            "state": state,
            "item_count": len(items) if state in ("ok", "empty") else None,
            "first_ref": refs[0],
            "last_ref": refs[-1],
            "items": [
                row | _parse_candidate(site, item) | {"pos": pos}
                for pos, item in enumerate(items, 1)
            ],
        }
        pages += [page] * (site in LISTING_URL_TEMPLATES)
    return pages


def _extract_listing_id(url):
    parts = urlsplit(urljoin("https://site1.example", values.string(url) or ""))
    segments = parts.path.removesuffix("/").split("/")
    is_listing = parts.netloc.lower() == "site1.example" and segments[:-1] == [
        "",
        "listing",
    ]
    return segments[-1] if is_listing else None


def _parse_candidate(site, item):
    if site == "site1":
        listing_id = _extract_listing_id(get_nested(item, "url"))
        raw_end = get_nested(item, "timestamp_end")
        end_date = values.epoch_to_date(values.parse_integer(raw_end))
    else:
        listing_id = (values.label(get_nested(item, "id")) or "").strip()
        raw_end = get_nested(item, "auction_end")
        end_date = values.parse_iso_date((values.string(raw_end) or "").strip())
    title = values.string(get_nested(item, "title"))
    candidate = {
        "source_listing_id": listing_id,
        "url": LISTING_URL_TEMPLATES.get(site, "").format(listing_id),
        "title": title.strip() if title else None,
        "auction_end_date": end_date,
    }
    is_valid = bool(listing_id) and (
        end_date is not None or raw_end is None or raw_end == ""
    )
    return (candidate if is_valid else dict.fromkeys(candidate)) | {"valid": is_valid}


def replay_discovery_requests(folder):
    """Yield (request, inspected items, stop reason) for each discover request, in chronological order."""
    pages = {
        (page["run_id"], page["source_site"], page["page"]): page
        for page in index_pages(folder)
    }
    for request in sorted(
        requests(folder, "discover"), key=itemgetter("requested_at", "run_id")
    ):
        items, page_number = [], 1
        while (
            page := pages.get((request["run_id"], request["source_site"], page_number))
        ) and page["state"] == "ok":
            items = items + page["items"]
            page_number = page_number + 1
        steps = []
        remaining = first([request["row_limit"], float("inf")])
        stop_reason = None
        for item in items:
            if remaining <= 0 or stop_reason:
                break
            end_date = item["auction_end_date"]
            stop_reason = (
                "cutoff" if end_date and end_date < request["cutoff"] else None
            )
            outcome = first_matching_label(
                [
                    (not item["valid"], "invalid"),
                    (not end_date, "undated"),
                    (stop_reason, "stale"),
                    (True, "saved"),
                ]
            )
            steps.append(item | {"outcome": outcome})
            remaining -= item["valid"]
        yield request, steps, stop_reason or (
            "limit" if remaining <= 0 else page["state"] if page else "missing"
        )


def saves(folder):
    return [
        step
        for _, steps, _ in replay_discovery_requests(folder)
        for step in steps
        if step["outcome"] == "saved"
    ]


def _group_responses_by_visit(folder):
    rows = distinct(folder, "response_log", "visit_id", "seq")
    return group_rows(
        rows, itemgetter("visit_id", "source_listing_id"), itemgetter("seq")
    ).items()


def _check_capture_response(response):
    return [
        (not response, "not found"),
        (not 200 <= (response.get("status") or 0) < 300, "failed"),
        (values.parse_json(response.get("body")) is ABSENT, "invalid json"),
    ]


def index_captures(folder):
    for (visit_id, listing_id), rows in _group_responses_by_visit(folder):
        if listing_id is not None:
            continue
        rows = [
            row | {"query": parse_qs(urlsplit(row["url"]).query)}
            for row in rows
            if row["url"].startswith(API_URL)
        ]
        response = (
            first(row for row in rows if row["query"].get("status") == ["closed"]) or {}
        )
        auctions = get_nested(values.parse_json(response.get("body")), "auctions")
        timestamp, signature = (
            first(get_nested(response, "query", name) or [])
            for name in ("timestamp", "signature")
        )
        checks = [
            (not (timestamp and signature), "unsigned"),
            (not isinstance(auctions, list), "no list"),
        ]
        state = first_matching_label(_check_capture_response(response) + checks) or "ok"
        capture_values = (
            (timestamp, signature, len(auctions))
            if state == "ok"
            else (None, None, None)
        )
        yield {"visit_id": visit_id, "seq": response.get("seq"), "state": state} | dict(
            zip(("request_timestamp", "signature", "auction_count"), capture_values)
        )


def listing_captures(folder):
    for (visit_id, listing_id), rows in _group_responses_by_visit(folder):
        if listing_id is not None:
            response = (
                first(
                    row
                    for row in rows
                    if row["url"].startswith(f"{API_URL}/{listing_id}")
                )
                or {}
            )
            state = first_matching_label(_check_capture_response(response)) or "ok"
            yield {
                "visit_id": visit_id,
                "source_listing_id": listing_id,
                "visited_at": min(row["captured_at"] for row in rows),
                "seq": response.get("seq"),
                "status": response.get("status"),
                "state": state,
                "payload": response["body"] if state == "ok" else None,
            }


def attempts(folder):
    """Map each listing key to its fetch attempts, as sorted (timestamp, id, document or None) tuples."""
    attempts_by_key = defaultdict(list)
    for row in distinct(folder, "fetch_log", "fetch_id"):
        if row["source_site"] == "site1":
            attempts_by_key[get_listing_key(row)].append(
                (
                    row["fetched_at"],
                    row["fetch_id"],
                    row["body"] if _is_successful_response("site1", row) else None,
                )
            )
    for visit in listing_captures(folder):
        attempts_by_key["site2", visit["source_listing_id"]].append(
            (visit["visited_at"], visit["visit_id"], visit["payload"])
        )
    return {
        key: sorted(fetch_attempts) for key, fetch_attempts in attempts_by_key.items()
    }


def filter_successful_attempts(fetch_attempts):
    return [attempt for attempt in fetch_attempts if attempt[2] is not None]
