"""In-memory model of the stored tables, held as dicts indexed by listing key and updated one listing at a time."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from operator import itemgetter

from tests.helpers import read_rows
from tests.row_model import crawl, pages, payloads, values
from tests.row_model.crawl import LISTING_URL_TEMPLATES, get_listing_key
from tests.row_model.values import first_matching_label

NOW = datetime(2026, 7, 1, tzinfo=UTC)
SITE_PARSERS = {"site1": pages, "site2": payloads}
FIELDS = (
    "url make model_raw model_normalized year mileage tmu vin sale_price sold auction_end_date transmission "
    "listing_details_raw"
).split()


def key_to_dict(key):
    return {"source_site": key[0], "source_listing_id": key[1]}


def rejection(key, document):
    return SITE_PARSERS[key[0]].rejection(key[1], document)


def _check_ranges(row):
    return [
        (row["make"] is None, "make"),
        (not 1886 <= (row["year"] or 0) <= 2100, "year"),
        (
            row.get("mileage_unreadable") or not 0 <= (row["mileage"] or 0) < 2**31,
            "mileage",
        ),
        (row["tmu"] is None, "tmu"),
        (row["sale_price"] is None or not 0 <= row["sale_price"] < 2**31, "sale_price"),
    ]


def conform_listing(key, document, rules):
    row = SITE_PARSERS[key[0]].fields(key[1], document)
    error = row["error"] or first_matching_label(_check_ranges(row))
    if error:
        return (
            key_to_dict(key)
            | dict.fromkeys(FIELDS)
            | {"stage": "transform" if row["error"] else "load", "error": error}
        )
    model = values.normalize_model(rules, row["make"], row["model_raw"])
    return (
        key_to_dict(key)
        | row
        | {
            "stage": None,
            "url": LISTING_URL_TEMPLATES[key[0]].format(key[1]),
            "model_normalized": model,
        }
    )


def violation(change):
    end_date = change["auction_end_date"] or ""
    details = change["listing_details_raw"]
    return first_matching_label(
        [
            *[
                (change[column] is None, column)
                for column in ("source_site", "listing_id", "url")
            ],
            *_check_ranges(change),
            (change["sold"] is None, "sold"),
            (
                not (
                    re.fullmatch(r"\d{4}-\d\d-\d\d", end_date)
                    and values.parse_iso_date(end_date)
                ),
                "auction_end_date",
            ),
            (
                change["transmission"] not in (None, "manual", "automatic"),
                "transmission",
            ),
            (
                details is not None and values.parse_json(details) is values.ABSENT,
                "listing_details_raw",
            ),
        ]
    )


def get_valid_versions(folder):
    """Return the valid staged records for each listing key, ordered from oldest to newest."""
    changes = [
        row
        for row in crawl.distinct(folder, "listing_changes", "change_id")
        if not violation(row)
    ]
    parsed_changes = [
        row | {"auction_end_date": values.parse_iso_date(row["auction_end_date"])}
        for row in changes
    ]
    return crawl.group_rows(
        parsed_changes,
        itemgetter("source_site", "listing_id"),
        itemgetter("transformed_at", "change_id"),
    )


class LedgerModel:
    """Reference model of the ledger tables. No IDs are generated for new rows, since the jobs may assign any ID."""

    def __init__(self, folder):
        self.folder = folder
        self.rules = read_rows(folder, "model_mappings")
        self.attempts = crawl.attempts(folder)
        self.candidates = {
            get_listing_key(row): row
            for row in read_rows(folder, "discovered_listings")
        }
        self.listings = {
            get_listing_key(row): row for row in read_rows(folder, "listings")
        }
        self.raw = {
            get_listing_key(row): row | {"document": row[f"raw_{doc_format}"]}
            for site, doc_format in (("site1", "html"), ("site2", "json"))
            for row in read_rows(folder, f"raw_listing_{doc_format}")
            if row["source_site"] == site
        }

    def undecided(self):
        return [
            key
            for key, row in self.candidates.items()
            if key[0] in LISTING_URL_TEMPLATES and row["eligible"] is None
        ]

    def unprocessed(self):
        pending_rows = [row for row in self.raw.values() if not row["processed"]]
        return [
            get_listing_key(row)
            for row in sorted(pending_rows, key=itemgetter("created_at", "id"))
        ]

    def discover(self):
        defaults = dict.fromkeys(
            ["id", "eligible", "eligibility_reason", "ingested_at"]
        ) | {"discovered_at": NOW}
        for item in crawl.saves(self.folder):
            updates = {
                name: item[name] for name in ("url", "title", "auction_end_date")
            } | {"last_seen_at": NOW}
            self.candidates.setdefault(
                get_listing_key(item), key_to_dict(get_listing_key(item)) | defaults
            ).update(updates)

    def ingest(self, key, url=None):
        successful_attempts = crawl.filter_successful_attempts(
            self.attempts.get(key, [])
        )
        if not successful_attempts:
            return key_to_dict(key) | {
                "outcome": "scrape_failed",
                "attempt_id": None,
                "reason": None,
            }
        _, attempt_id, document = successful_attempts[-1]
        reason = rejection(key, document)
        candidate = self.candidates.get(key, {})
        candidate.update(eligible=not reason, eligibility_reason=reason)
        if not reason:
            candidate["ingested_at"] = NOW
            raw_row = self.raw.setdefault(
                key, key_to_dict(key) | {"id": 0, "created_at": NOW}
            )
            raw_row.update(
                url=url or LISTING_URL_TEMPLATES[key[0]].format(key[1]),
                document=document,
                processed=False,
            )
        return key_to_dict(key) | {
            "outcome": "rejected" if reason else "accepted",
            "attempt_id": attempt_id,
            "reason": reason,
        }

    def ingest_all(self):
        return [
            self.ingest(key, self.candidates[key]["url"]) for key in self.undecided()
        ]

    def load(self, key, row):
        listing = self.listings.setdefault(
            key, key_to_dict(key) | {"id": None, "created_at": NOW}
        )
        row = row | {
            "model_normalized": values.normalize_model(
                self.rules, row["make"], row["model_raw"]
            )
        }
        listing.update({field: row[field] for field in FIELDS}, updated_at=NOW)
        self.raw.get(key, {})["processed"] = True

    def transform(self, key):
        if key not in self.raw:
            doc_format = "HTML" if key[0] == "site1" else "JSON"
            return key_to_dict(key) | {
                "stage": "transform",
                "error": f"Raw {doc_format} record not found for listing ID: {key[1]}",
            }
        row = conform_listing(key, self.raw[key]["document"], self.rules)
        if not row["error"]:
            self.load(key, row)
        return row

    def transform_all(self):
        return [self.transform(key) for key in self.unprocessed()]

    def state(self, key):
        """Return a listing's state across all tables, with nulls for missing values."""
        candidate, raw_row, listing = (
            table.get(key, {}) for table in (self.candidates, self.raw, self.listings)
        )
        return {
            **{
                name: candidate.get(name)
                for name in (
                    "discovered_at",
                    "eligible",
                    "eligibility_reason",
                    "ingested_at",
                )
            },
            **{
                name: listing.get(name)
                for name in ("sale_price", "created_at", "updated_at")
            },
            "raw_url": raw_row.get("url"),
            "raw_created_at": raw_row.get("created_at"),
            "processed": raw_row.get("processed"),
            "raw_json": raw_row.get("document"),
            "raw_bytes": len(raw_row["document"].encode()) if raw_row else None,
        }
