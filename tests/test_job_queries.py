"""Compare batch job results on full datasets with the row-based reference model."""

from __future__ import annotations

import math
from collections import Counter
from itertools import count, pairwise
from operator import itemgetter

import pytest

from lotledger.jobs.daily import run_daily
from lotledger.queries import discovery, ingest, loading, operations, runs
from lotledger.queries.workspace import Workspace
from lotledger.schemas import LISTINGS, STORED_TABLES
from tests.helpers import assert_rows_equal, collect, make_df, read_rows, schema_string
from tests.row_model import crawl, ledger, pages, values
from tests.row_model.crawl import get_listing_key
from tests.row_model.ledger import key_to_dict
from tests.scans import filter_operators, get_executed_operators


@pytest.fixture
def model(data_dir):
    return ledger.LedgerModel(data_dir)


def assert_table_matches(actual_df, expected, site=None):
    """Assert that rows match, existing IDs are preserved, and new IDs are unique and above the existing maximum."""
    rows = [{"source_site": site} | row for row in collect(actual_df)]
    max_existing_id = max(row["id"] or 0 for row in expected.values())
    assert len({row["id"] for row in rows}) == len(rows)
    masked_rows = [
        row | {"id": None} if row["id"] > max_existing_id else row for row in rows
    ]
    expected_rows = [row for key, row in expected.items() if site in (None, key[0])]
    assert_rows_equal(
        make_df(actual_df.sparkSession, schema_string(actual_df), masked_rows),
        expected_rows,
    )
    return {get_listing_key(row): row["id"] for row in rows}


@pytest.mark.parametrize(
    ("query", "site"),
    [(discovery.discover_site1, "site1"), (discovery.discover_site2, "site2")],
)
@pytest.mark.usefixtures("tiny_blocks")
def test_discover(spark, data_dir, model, query, site):
    model.discover()
    ids = assert_table_matches(query(spark, data_dir), model.candidates, site)
    ids_in_insert_order = [
        ids[key]
        for key, row in model.candidates.items()
        if key[0] == site and row["id"] is None
    ]
    assert ids_in_insert_order == sorted(ids_in_insert_order)


@pytest.mark.parametrize(
    ("query", "site"),
    [
        (ingest.ingest_discovered_site1, "site1"),
        (ingest.ingest_discovered_site2, "site2"),
    ],
)
def test_ingest(spark, data_dir, model, query, site):
    outcomes = [
        row | dict.fromkeys(["fetch_id", "visit_id"], row["attempt_id"])
        for row in model.ingest_all()
    ]
    assert_rows_equal(
        query(spark, data_dir),
        [
            row | model.state(get_listing_key(row))
            for row in outcomes
            if row["source_site"] == site
        ],
    )


@pytest.mark.parametrize(
    ("query", "site"),
    [
        (loading.transform_discovered_site1, "site1"),
        (loading.transform_discovered_site2, "site2"),
    ],
)
def test_transform(spark, data_dir, model, query, site):
    model.transform_all()
    assert_table_matches(query(spark, data_dir), model.listings, site)


def test_daily_run(spark, data_dir, model):
    model.discover()
    model.ingest_all()
    model.transform_all()
    assert_table_matches(runs.daily_run(spark, data_dir), model.listings)


def test_daily_run_on_compacted_store_with_broadcast_disabled(
    spark, data_dir, model, set_conf
):
    workspace = Workspace(spark, data_dir)
    workspace.store.compact(STORED_TABLES)
    bloom_filter_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": 0
    }
    set_conf(
        bloom_filter_conf
        | {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 5,
        }
    )
    run_daily(workspace.store, workspace, workspace.run)
    model.discover()
    model.ingest_all()
    model.transform_all()
    assert_table_matches(
        workspace.store.read(LISTINGS).select(*loading.LISTING_COLUMNS), model.listings
    )
    for table in STORED_TABLES:
        assert not filter_operators(
            get_executed_operators(workspace.store.read(table)), "Exchange", "url"
        )


def test_ingest_requested(spark, data_dir, model):
    results = [
        request | model.ingest(get_listing_key(request))
        for request in crawl.requests(data_dir, "ingest")
    ]
    assert_rows_equal(
        runs.ingest_requested(spark, data_dir),
        [row | model.state(get_listing_key(row)) for row in results],
    )


def test_transform_requested(spark, data_dir, model):
    results = [
        request | model.transform(get_listing_key(request))
        for request in crawl.requests(data_dir, "transform")
    ]
    flagged = [
        row | {"transformed": row["stage"] != "transform", "loaded": not row["error"]}
        for row in results
    ]
    assert_rows_equal(
        runs.transform_requested(spark, data_dir),
        [row | model.state(get_listing_key(row)) for row in flagged],
    )


def test_run_requested(spark, data_dir, model):
    expected = []
    for request in crawl.requests(data_dir, "run"):
        row = request | model.ingest(get_listing_key(request))
        row["accepted"] = row["raw_stored"] = row["outcome"] == "accepted"
        if row["accepted"]:
            result = model.transform(get_listing_key(request))
            row.update(
                outcome=f"{result['stage']}_failed" if result["stage"] else "loaded",
                reason=result["error"],
            )
        row.update(
            transformed=row["outcome"] in ("load_failed", "loaded"),
            loaded=row["outcome"] == "loaded",
        )
        expected.append(row | model.state(get_listing_key(request)))
    assert_rows_equal(runs.run_requested(spark, data_dir), expected)


def test_request_summaries(spark, data_dir):
    flags = {
        "ingest": ["accepted", "raw_stored"],
        "transform": ["transformed", "loaded"],
    }
    expected = []
    for command, flag_names in (
        flags | {"run": flags["ingest"] + flags["transform"]}
    ).items():
        model = ledger.LedgerModel(data_dir)
        for request in crawl.requests(data_dir, command):
            key = get_listing_key(request)
            row = (
                {"outcome": "accepted"} if command == "transform" else model.ingest(key)
            )
            failed = row["outcome"] == "scrape_failed"
            if command != "ingest" and row["outcome"] == "accepted":
                row["reason"] = model.transform(key)["error"]
                failed = row["reason"] is not None
            flags_text = " ".join(
                f"{name}={'false' if row['outcome'] == 'rejected' else 'true'}"
                for name in flag_names
            )
            line = (
                None
                if failed
                else f"{command.capitalize()} summary: listing_id={key[1]} {flags_text}"
            )
            expected.append(request | row | {"failed": failed, "summary_line": line})
    assert_rows_equal(runs.request_summaries(spark, data_dir), expected)


def test_catch_up(spark, data_dir, model):
    expected = []
    for key in model.undecided():
        row = (
            key_to_dict(key)
            | dict.fromkeys(
                ["decided_on", "attempt_id", "eligible", "eligibility_reason"]
            )
            | {"failed_days": 0}
        )
        for day, ((_, attempt_id, document), *_) in crawl.group_rows(
            model.attempts.get(key, []), lambda attempt: attempt[0].date()
        ).items():
            if document is not None:
                reason = ledger.rejection(key, document)
                row.update(
                    decided_on=day,
                    attempt_id=attempt_id,
                    eligible=not reason,
                    eligibility_reason=reason,
                )
                break
            row["failed_days"] += 1
        expected.append(row)
    assert_rows_equal(ingest.ingest_catch_up(spark, data_dir), expected)


def test_ingest_summary(spark, data_dir, model):
    outcomes, expected = model.ingest_all(), []
    for site, raw_format in (("site1", "html"), ("site2", "json")):
        by_outcome = Counter(
            row["outcome"] for row in outcomes if row["source_site"] == site
        )
        counts = {
            "selected": by_outcome.total(),
            "scrape_attempted": by_outcome.total(),
            "scrape_failed": by_outcome["scrape_failed"],
        }
        counts |= {
            "rejected": by_outcome["rejected"],
            f"raw_{raw_format}_stored": by_outcome["accepted"],
            "accepted": by_outcome["accepted"],
        }
        line = "Ingest-discovered summary: " + " ".join(
            f"{name}={value}" for name, value in counts.items()
        )
        expected.append(
            counts
            | {
                "source_site": site,
                "raw_stored": by_outcome["accepted"],
                "summary_line": line,
            }
        )
    assert_rows_equal(ingest.ingest_summary(spark, data_dir), expected)


def test_transform_summary(spark, data_dir, model):
    results, expected = model.transform_all(), []
    for site in ("site1", "site2"):
        by_stage = Counter(
            row["stage"] for row in results if row["source_site"] == site
        )
        counts = {
            "selected": by_stage.total(),
            "transformed_and_loaded": by_stage[None],
        }
        counts |= {
            "transform_failed": by_stage["transform"],
            "load_failed": by_stage["load"],
        }
        line = "Transform-discovered summary: " + " ".join(
            f"{name}={value}" for name, value in counts.items()
        )
        expected.append(counts | {"source_site": site, "summary_line": line})
    assert_rows_equal(loading.transform_summary(spark, data_dir), expected)


def expected_rejects(model):
    rejects = [
        row | {"reason": row["error"]} for row in model.transform_all() if row["error"]
    ]
    for row in model.ingest_all():
        if row["outcome"] == "rejected":
            rejects.append(row | {"stage": "eligibility"})
        elif row["outcome"] == "scrape_failed":
            rejects.append(
                row
                | {
                    "stage": "scrape",
                    "reason": (
                        "fetch failed"
                        if get_listing_key(row) in model.attempts
                        else "never fetched"
                    ),
                }
            )
    return rejects


def test_reject_log(spark, data_dir, model):
    assert_rows_equal(operations.reject_log(spark, data_dir), expected_rejects(model))


def test_reject_breakdown(spark, data_dir, model):
    rejects = expected_rejects(model)
    for row in rejects:
        row["reason_group"] = (
            row["reason"].split(":")[0]
            if row["reason"].startswith("excluded ")
            else row["reason"]
        )
    totals = Counter((row["source_site"], row["stage"]) for row in rejects)
    expected = [
        {
            **rows[0],
            "listing_count": len(rows),
            "distinct_reasons": len({row["reason"] for row in rows}),
            "share_of_stage": len(rows) / totals[key[:2]],
            "example_listing_id": min(row["source_listing_id"] for row in rows),
        }
        for key, rows in crawl.group_rows(
            rejects, itemgetter("source_site", "stage", "reason_group")
        ).items()
    ]
    assert_rows_equal(operations.reject_breakdown(spark, data_dir), expected)


def test_drain_transform_queue(spark, data_dir, model):
    expected = []
    for site in ("site1", "site2"):
        batch_size = math.ceil(sum(key[0] == site for key in model.unprocessed()) / 3)
        for round_no in count(1):
            queue = [key for key in model.unprocessed() if key[0] == site]
            by_stage = Counter(
                model.transform(key)["stage"] for key in queue[:batch_size]
            )
            counts = {
                "selected": by_stage.total(),
                "loaded": by_stage[None],
                "remaining": len(queue) - by_stage[None],
            }
            counts |= {
                "transform_failed": by_stage["transform"],
                "load_failed": by_stage["load"],
            }
            expected.append({"source_site": site, "round_no": round_no} | counts)
            if not by_stage[None]:
                break
    assert_rows_equal(loading.drain_transform_queue(spark, data_dir), expected)


def test_validate_changes(spark, data_dir):
    changes = crawl.distinct(data_dir, "listing_changes", "change_id")
    expected = [
        row | {"violation": ledger.violation(row), "valid": not ledger.violation(row)}
        for row in changes
    ]
    assert_rows_equal(loading.validate_listing_changes(spark, data_dir), expected)


def test_load(spark, data_dir, model):
    for key, versions in ledger.get_valid_versions(data_dir).items():
        model.load(key, versions[-1])
    expected = {
        key: row | {"raw_processed": model.state(key)["processed"]}
        for key, row in model.listings.items()
    }
    assert_table_matches(loading.load_listings(spark, data_dir), expected)


@pytest.mark.usefixtures("either_size")
def test_price_corrections(spark, data_dir, model):
    expected = []
    for key, versions in ledger.get_valid_versions(data_dir).items():
        for old, new in pairwise(
            [model.listings[key], *versions] if key in model.listings else versions
        ):
            correction = {
                "old_price": old["sale_price"],
                "new_price": new["sale_price"],
                "old_sold": old["sold"],
                "new_sold": new["sold"],
            }
            if (old["sale_price"], old["sold"]) != (new["sale_price"], new["sold"]):
                expected.append(new | key_to_dict(key) | correction)
    assert_rows_equal(operations.price_corrections(spark, data_dir), expected)


def rebuilt(model):
    rows = [
        ledger.conform_listing(key, raw["document"], model.rules)
        for key, raw in model.raw.items()
    ]
    return [row for row in rows if not row["error"]]


def test_rebuild(spark, data_dir, model):
    assert_rows_equal(loading.rebuild_listings(spark, data_dir), rebuilt(model))


def test_drift(spark, data_dir, model):
    def cast_to_string(value):
        return (
            None
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    pairs = [
        (model.listings[get_listing_key(fresh)], fresh)
        for fresh in rebuilt(model)
        if get_listing_key(fresh) in model.listings
    ]
    expected = [
        fresh
        | {
            "column_name": field,
            "stored_value": cast_to_string(stored[field]),
            "fresh_value": cast_to_string(fresh[field]),
        }
        for stored, fresh in pairs
        for field in ledger.FIELDS[:-1]
        if stored[field] != fresh[field]
    ]
    assert_rows_equal(operations.listing_drift(spark, data_dir), expected)


def test_rescreen(spark, data_dir, model):
    terms = {
        (row["applies_to"], values.fold(row["term"]))
        for row in read_rows(data_dir, "exclusion_terms")
    }
    expected = []
    for key, raw in model.raw.items():
        if key[0] == "site1":
            fields = [
                ("category", value)
                for value in pages.get_group_values(
                    pages.fragments(raw["document"]), "Category"
                )
            ]
        else:
            fields = [
                (
                    field,
                    values.get_nested(
                        values.parse_json(raw["document"]), "listing", field
                    ),
                )
                for field in ("model", "make")
            ]
        reasons = [
            f"excluded {field}: {value}"
            for field, value in fields
            if (field, values.fold(value)) in terms
        ]
        expected += [
            key_to_dict(key) | {"reason": reason, "loaded": key in model.listings}
            for reason in reasons[:1]
        ]
    assert_rows_equal(operations.rescreen_documents(spark, data_dir), expected)


def test_normalize_models(spark, data_dir, model):
    expected = []
    for row in model.listings.values():
        rule = (
            values.first(
                values.matching_rules(model.rules, row["make"], row["model_raw"])
            )
            or {}
        )
        model_normalized = rule.get("model_normalized")
        rule_match = {
            "make_key": values.fold(row["make"]),
            "rule_id": rule.get("rule_id"),
            "model_normalized": model_normalized,
        }
        expected.append(
            row | rule_match | {"changed": model_normalized != row["model_normalized"]}
        )
    assert_rows_equal(loading.normalize_models(spark, data_dir), expected)
