"""Compare request, index page and fetch log queries with the reference row model on full datasets."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from operator import itemgetter

import pytest

from lotledger.queries import discovery, ingest, operations
from tests.helpers import assert_rows_equal, collect, read_rows
from tests.row_model import crawl
from tests.row_model.crawl import get_listing_key
from tests.row_model.ledger import key_to_dict, rejection


@pytest.mark.parametrize(
    ("query", "model"),
    [
        (discovery.route_requests, crawl.requests),
        (discovery.index_page_check, crawl.index_pages),
        (discovery.index_capture_site2, crawl.index_captures),
        (ingest.listing_capture_site2, crawl.listing_captures),
    ],
)
def test_query_matches_row_model(spark, data_dir, query, model):
    assert_rows_equal(query(spark, data_dir), model(data_dir))


@pytest.mark.parametrize(
    ("query", "site"),
    [(discovery.candidates_site1, "site1"), (discovery.candidates_site2, "site2")],
)
def test_candidates(spark, data_dir, query, site):
    pages = [
        page for page in crawl.index_pages(data_dir) if page["source_site"] == site
    ]
    assert_rows_equal(
        query(spark, data_dir), [item for page in pages for item in page["items"]]
    )


@pytest.mark.usefixtures("either_size")
def test_discovery_walk(spark, data_dir):
    assert_rows_equal(
        discovery.discovery_walk(spark, data_dir),
        [
            step
            for _, steps, _ in crawl.replay_discovery_requests(data_dir)
            for step in steps
        ],
    )


def test_discovery_summary(spark, data_dir):
    known_keys = {
        get_listing_key(row) for row in read_rows(data_dir, "discovered_listings")
    }
    expected = []
    for request, steps, stop_reason in crawl.replay_discovery_requests(data_dir):
        outcomes = Counter(step["outcome"] for step in steps)
        new_keys = {
            get_listing_key(step) for step in steps if step["outcome"] == "saved"
        } - known_keys
        known_keys |= new_keys
        counts = {
            "inspected": len(steps) - outcomes["invalid"],
            "newly_discovered": len(new_keys),
            "existing_or_updated": outcomes["saved"] - len(new_keys),
            "failed": outcomes["invalid"] + outcomes["undated"],
        }
        summary_line = "Discovery summary: inspected={} new={} existing_or_updated={} failed={}".format(
            *counts.values()
        )
        expected.append(
            request
            | counts
            | {"stop_reason": stop_reason, "summary_line": summary_line}
        )
    assert_rows_equal(discovery.discovery_summary(spark, data_dir), expected)


def test_latest_documents(spark, data_dir):
    expected = []
    for key, attempts in crawl.attempts(data_dir).items():
        attempted_at, attempt_id, document = (
            crawl.filter_successful_attempts(attempts) or [(None, None, None)]
        )[-1]
        size = None if document is None else len(document.encode())
        expected.append(
            key_to_dict(key)
            | {
                "attempts": len(attempts),
                "attempt_id": attempt_id,
                "attempted_at": attempted_at,
                "document_bytes": size,
            }
        )
    assert_rows_equal(ingest.latest_documents(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "site"),
    [(ingest.eligibility_site1, "site1"), (ingest.eligibility_site2, "site2")],
)
def test_eligibility(spark, data_dir, query, site):
    expected = []
    for key, attempts in crawl.attempts(data_dir).items():
        for _, attempt_id, document in crawl.filter_successful_attempts(attempts) * (
            key[0] == site
        ):
            reason = rejection(key, document)
            expected.append(
                key_to_dict(key)
                | {
                    "fetch_id": attempt_id,
                    "visit_id": attempt_id,
                    "eligible": not reason,
                    "reason": reason,
                }
            )
    assert_rows_equal(query(spark, data_dir), expected)


@pytest.mark.usefixtures("either_size")
def test_retry_report(spark, data_dir):
    expected = []
    for key, attempts in crawl.attempts(data_dir).items():
        outcomes = "".join(
            "F" if document is None else "s" for _, _, document in attempts
        )
        metrics = {
            "attempts": len(outcomes),
            "failures": outcomes.count("F"),
            "longest_streak": max(map(len, outcomes.split("s"))),
            "open_streak": len(outcomes.split("s")[-1]),
            "first_attempt_at": attempts[0][0],
            "recovered_at": (
                attempts[outcomes.index("Fs") + 1][0] if "Fs" in outcomes else None
            ),
        }
        expected += [key_to_dict(key) | metrics] * ("F" in outcomes)
    assert_rows_equal(operations.fetch_retry_report(spark, data_dir), expected)


@pytest.mark.usefixtures("either_size")
def test_candidate_sightings(spark, data_dir):
    items = [
        item
        for page in crawl.index_pages(data_dir)
        for item in page["items"]
        if item["valid"]
    ]
    expected = [
        {
            **key_to_dict(key),
            "sightings": len(sightings),
            "runs": len({item["run_id"] for item in sightings}),
            "first_seen_at": sightings[0]["fetched_at"],
            "last_seen_at": sightings[-1]["fetched_at"],
            "title_changes": sum(
                a["title"] != b["title"] for a, b in pairwise(sightings)
            ),
            "date_changes": sum(
                a["auction_end_date"] != b["auction_end_date"]
                for a, b in pairwise(sightings)
            ),
            "last_title": sightings[-1]["title"],
        }
        for key, sightings in crawl.group_rows(
            items, get_listing_key, itemgetter("fetched_at", "run_id", "page", "pos")
        ).items()
    ]
    assert_rows_equal(operations.candidate_sightings(spark, data_dir), expected)


def test_approx_hot_urls_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        re.split("[?#]", row["url"])[0] for row in read_rows(data_dir, "response_log")
    )
    total = exact_counts.total()
    actual = collect(operations.approx_hot_urls(spark, data_dir))
    assert {row["address"] for row in actual} >= {
        url for url, count in exact_counts.items() if count >= 0.005 * total
    }
    for row in actual:
        assert row["total_responses"] == total
        assert exact_counts[row["address"]] >= 0.0025 * total
        assert abs(row["responses"] - exact_counts[row["address"]]) <= 0.00125 * total
