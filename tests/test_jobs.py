"""Test batch job options, idempotency, crash recovery and run records on a small synthetic landing folder."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from lotledger import cli
from lotledger.jobs import backfill, load
from lotledger.jobs.daily import run_daily
from lotledger.jobs.discover import discover
from lotledger.jobs.dispatch import InvalidJobRequestError, run_job
from lotledger.jobs.drain import drain_transform_queue
from lotledger.jobs.ingest import run_catch_up
from lotledger.jobs.run import Run
from lotledger.plans.models import built_in_rules
from lotledger.schemas import (
    DISCOVERED_LISTINGS,
    ELIGIBILITY_DECISIONS,
    FETCH_LOG,
    INDEX_PAGES,
    LISTING_CHANGES,
    LISTINGS,
    QUARANTINED_CHANGES,
    QUARANTINED_DECISIONS,
    RAW_LISTING_HTML,
    RAW_LISTING_JSON,
    REJECTS,
    RESPONSE_LOG,
    RUN_REQUESTS,
    RUN_SUMMARIES,
)
from lotledger.sites import SITE1, SITE2
from lotledger.sources.folder import TableFolder
from lotledger.sources.store import Store, Write
from tests.helpers import (
    Stopped,
    collect,
    make_df,
    june,
    crash_before_publish,
    collect_tuples,
    write_table,
)
from tests.samples import (
    JUNE_15_EPOCH_SECONDS,
    make_staged_change,
    fetch,
    make_index_page,
    item,
    page,
    payload,
    request,
    make_response,
    make_stored_row,
)

pytestmark = pytest.mark.usefixtures("interpreted")


@pytest.fixture
def landing(spark, tmp_path):
    folder = tmp_path / "landing"
    items = [
        item("1994-good"),
        None,
        item("1994-abroad"),
        item("1994-unreadable"),
        item("1994-down", JUNE_15_EPOCH_SECONDS - 86400),
    ]
    auctions = [{"id": "Ab", "auction_end": "2026-06-15"}]
    bodies = {
        "1994-good": page(),
        "1994-abroad": page(country="CAN"),
        "1994-unreadable": page(details=()),
        "1994-down": None,
    }
    write_table(
        folder,
        RUN_REQUESTS,
        [request(1, "site1", "discover"), request(2, "site2", "discover")],
    )
    write_table(
        folder,
        INDEX_PAGES,
        [
            make_index_page(1, 1, items),
            make_index_page(1, 2, "{"),
            make_index_page(2, 1, auctions, "site2"),
        ],
    )
    write_table(
        folder,
        FETCH_LOG,
        [fetch(fetch_id, *entry) for fetch_id, entry in enumerate(bodies.items())],
    )
    write_table(
        folder,
        RESPONSE_LOG,
        [make_response(1, 1, "Ab", payload(make="porsche", model="991 911 Carrera"))],
    )
    return TableFolder(spark, folder)


def write_rows(store, table, *rows):
    store.commit([Write(table, make_df(store.spark, table.ddl, rows))])


def test_daily_run_resumes_after_crash_and_next_run_leaves_listings_unchanged(
    spark, store, landing
):
    run = Run(june(21))
    with pytest.raises(Stopped):
        run_daily(crash_before_publish(store, commits=1), landing, run)
    after_ingest_crash = Store(spark, store.root)
    assert collect_tuples(
        after_ingest_crash.read(DISCOVERED_LISTINGS), "count(*)", "count(eligible)"
    ) == [(5, 0)]
    assert after_ingest_crash.read(RAW_LISTING_HTML).isEmpty()

    with pytest.raises(Stopped):
        run_daily(crash_before_publish(store, commits=1), landing, run)
    after_transform_crash = Store(spark, store.root)
    assert collect_tuples(
        after_transform_crash.read(RAW_LISTING_HTML), "processed"
    ) == [(False,), (False,)]
    assert after_transform_crash.read(LISTINGS).isEmpty()

    assert run_daily(store, landing, run).count() == 6
    assert collect_tuples(
        store.read(REJECTS), "source_listing_id", "stage", "reason"
    ) == [
        ("1994-abroad", "eligibility", "listing outside US"),
        ("1994-down", "scrape", "fetch failed"),
        ("1994-unreadable", "transform", "Could not parse listing details"),
        (None, "discover", "invalid item: request 1 page 1 position 2"),
        (None, "discover", "invalid page: request 1 page 2"),
    ]
    assert collect_tuples(
        store.read(LISTINGS), "source_listing_id", "model_normalized"
    ) == [("1994-good", None), ("Ab", "911")]

    listings = collect_tuples(store.read(LISTINGS), "*")
    summaries_df = run_daily(store, landing, Run(june(22))).filter("job != 'discover'")
    assert (
        collect_tuples(summaries_df, "source_site", "counters['selected']")
        == [("site1", 1)] * 2 + [("site2", 0)] * 2
    )
    assert collect_tuples(store.read(LISTINGS), "*") == listings
    assert set(
        collect_tuples(store.read(DISCOVERED_LISTINGS), "discovered_at", "last_seen_at")
    ) == {(june(21), june(22))}


def test_catch_up_stores_eligibility_decisions_and_documents(store, landing):
    write_rows(
        store,
        DISCOVERED_LISTINGS,
        *[
            make_stored_row(n, "site1", f"1994-{name}")
            for n, name in enumerate(["abroad", "down", "good"])
        ],
    )
    run_catch_up(store, landing, Run(june(9)), [SITE1])
    decisions = collect_tuples(
        store.read(DISCOVERED_LISTINGS),
        "id",
        "eligible",
        "eligibility_reason",
        "ingested_at",
    )
    assert decisions == [
        (0, False, "listing outside US", None),
        (1, None, None, None),
        (2, True, None, june(9)),
    ]
    assert collect_tuples(store.read(RAW_LISTING_HTML), "raw_html", "processed") == [
        (page(), False)
    ]


def test_discover_options_override_request_values(store, landing):
    def dry_run_discover(**options):
        summaries_df = discover(store, landing, Run(), [SITE1], dry_run=True, **options)
        return collect_tuples(
            summaries_df,
            "outcome",
            "counters['inspected']",
            "counters['newly_discovered']",
        )

    assert dry_run_discover(scrape_date="2026-06-15") == [("cutoff", 4, 3)]
    assert dry_run_discover(max_candidates=2) == [("limit", 2, 2)]
    assert store.read(DISCOVERED_LISTINGS).isEmpty()
    with pytest.raises(TypeError):
        dry_run_discover(scrape_date=20260615)


@pytest.mark.parametrize(
    ("source", "command", "listing_ids", "error"),
    [
        ("Site1", "discover", (), "unknown source"),
        ("site1", "run ", ("a",), "unknown command"),
        ("site2", "ingest", (), "listing id required"),
        ("site2", "run", ("",), "listing id required"),
    ],
)
def test_invalid_request_writes_nothing(
    spark, tmp_path, source, command, listing_ids, error
):
    with pytest.raises(InvalidJobRequestError, match=error):
        run_job(
            spark,
            source,
            command,
            store_path=tmp_path,
            landing_path=tmp_path,
            listing_ids=listing_ids,
        )
    assert not list(tmp_path.iterdir())


def test_same_run_id_skips_only_duplicate_requests(spark, store, landing):
    write_rows(
        store,
        RAW_LISTING_JSON,
        *[
            make_stored_row(n, "site2", listing_id)
            for n, listing_id in enumerate("ABCDE")
        ],
    )
    common_kwargs = {
        "store_path": store.root,
        "landing_path": landing.root,
        "run": Run(id="2026-07-01"),
    }

    def run_request(source, command, **options):
        summaries_df = run_job(spark, source, command, **common_kwargs, **options)
        return collect_tuples(
            summaries_df, "source_site", "source_listing_id", "counters['selected']"
        )

    for listing_id in "ABA":
        assert run_request("site2", "transform", listing_ids=[listing_id]) == [
            ("site2", listing_id, None)
        ]
    for batch_size in (1, 2, 1):
        assert run_request("site2", "transform-discovered", batch_size=batch_size) == [
            ("site2", None, batch_size)
        ]
    assert run_request("site1", "transform-discovered", batch_size=1) == [
        ("site1", None, 0)
    ]
    store.refresh()
    assert store.read(LISTINGS).count() == store.read(RUN_SUMMARIES).count() == 5


def test_run_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        Run(datetime(2026, 6, 1))


def test_cli_commands_end_to_end(spark, store, landing, capsys):
    def run_cli(command, exit_status=0):
        assert (
            cli.main(
                ["--store", store.root, "--landing", landing.root, *command.split()]
            )
            == exit_status
        )
        return sorted(
            line.partition(" summary: ")[2]
            for line in capsys.readouterr().out.splitlines()[1:]
        )

    assert run_cli("site1 discover --max-candidates 0") == [
        "inspected=0 new=0 existing_or_updated=0 failed=0"
    ]
    assert run_cli("site1 discover", 1) == [
        "inspected=4 new=4 existing_or_updated=0 failed=1 (request 1 broke off at invalid page 2)"
    ]
    assert run_cli("site1 discover --scrape-date 2026-06-15") == [
        "inspected=4 new=0 existing_or_updated=3 failed=1"
    ]
    assert run_cli("site1 ingest-discovered --batch-size -1") == [
        "selected=0 scrape_attempted=0 scrape_failed=0 rejected=0 raw_html_stored=0 accepted=0"
    ]
    assert run_cli("site1 ingest-discovered --batch-size 2") == [
        "selected=2 scrape_attempted=2 scrape_failed=0 rejected=1 raw_html_stored=1 accepted=1"
    ]
    assert run_cli("site1 transform-discovered --batch-size 5") == [
        "selected=1 transformed_and_loaded=1 transform_failed=0 load_failed=0"
    ]
    assert run_cli("site1 ingest --listing-id 1994-abroad")[0].endswith(
        "(listing outside US)"
    )
    assert run_cli("site2 ingest --listing-id ab", 1) == [
        "listing_id=ab accepted=false raw_stored=false (never fetched)"
    ]
    assert run_cli("site2 run --listing-id Ab") == [
        "listing_id=Ab accepted=true raw_stored=true transformed=true loaded=true"
    ]
    assert run_cli("site2 transform --listing-id Ab --listing-id ab", 1) == [
        "listing_id=Ab transformed=true loaded=true",
        "listing_id=ab transformed=false loaded=false (Raw JSON record not found for listing ID: ab)",
    ]
    assert run_cli("compact") == []
    store.refresh()
    assert collect_tuples(store.read(LISTINGS), "source_listing_id") == [
        ("1994-good",),
        ("Ab",),
    ]
    assert SITE2.own(store.read(DISCOVERED_LISTINGS)).isEmpty()


def test_drain_resumes_after_crash_and_stops_when_entire_batch_fails(spark, store):
    bodies = [
        payload(status="live") if code == "x" else payload() for code in "xooxooxoo"
    ]
    write_rows(
        store,
        RAW_LISTING_JSON,
        *[
            make_stored_row(n, "site2", f"d{n}", raw_json=body)
            for n, body in enumerate(bodies)
        ],
    )
    rules, run = built_in_rules(spark), Run()
    with pytest.raises(Stopped):
        drain_transform_queue(
            crash_before_publish(store, commits=2), rules, run, [SITE2]
        )
    summaries = collect(drain_transform_queue(store, rules, run, [SITE2]))
    counter_names = ("batch_no", "selected", "loaded", "transform_failed", "remaining")
    batches = sorted(
        tuple(summary["counters"][name] for name in counter_names)
        for summary in summaries
    )
    assert batches == [
        (1, 3, 2, 1, 7),
        (2, 3, 1, 2, 6),
        (3, 3, 1, 2, 5),
        (4, 3, 0, 3, 5),
    ]
    assert collect_tuples(store.read(LISTINGS), "source_listing_id") == [
        ("d1",),
        ("d2",),
        ("d4",),
        ("d5",),
    ]
    assert collect_tuples(store.read(REJECTS), "source_listing_id") == [
        ("d0",),
        ("d3",),
        ("d6",),
    ]
    assert (
        store.read(RAW_LISTING_JSON).filter("processed").count()
        == store.read(RUN_SUMMARIES).count()
        == 4
    )


def test_load_changes_is_idempotent_and_quarantines_once(spark, store):
    changes_df = make_df(
        spark,
        LISTING_CHANGES.ddl,
        [
            make_staged_change(1),
            make_staged_change(2, sale_price=7),
            make_staged_change(3, year=1),
        ]
        * 2,
    )
    snapshots = []
    for _ in range(2):
        load.load_changes(store, changes_df, built_in_rules(spark), Run(june(9)))
        snapshots.append(
            collect_tuples(store.read(LISTINGS), "id", "sale_price", "auction_end_date")
        )
    assert snapshots[0] == snapshots[1] and snapshots[0][0][1:] == (7, date(2026, 6, 1))
    assert collect_tuples(
        store.read(QUARANTINED_CHANGES), "change_id", "year", "violation"
    ) == [(3, 1, "year")]
    assert store.read(RAW_LISTING_HTML).isEmpty()


def test_rejection_without_reason_is_quarantined(spark, store):
    write_rows(store, DISCOVERED_LISTINGS, make_stored_row(1, "site1", "a"))
    decisions = [
        (1, "site1", "a", True, "fine", june(1)),
        (2, "site1", "a", False, " ", june(2)),
    ]
    decisions += [(3, "site1", "unknown", True, None, june(1))]
    load.apply_decisions(
        store, make_df(spark, ELIGIBILITY_DECISIONS.ddl, decisions * 2), Run()
    )
    assert collect_tuples(
        store.read(DISCOVERED_LISTINGS), "eligible", "eligibility_reason"
    ) == [(True, None)]
    assert collect_tuples(store.read(QUARANTINED_DECISIONS), "decision_id") == [(2,)]


def test_model_backfill_overwrites_unmatched_models_with_null(spark, store):
    models = [
        ("BMW", "E46 m3", "M3"),
        ("BMW", "M340i", None),
        ("Mercedes-Benz ", "W124 E-Class", "E-Class"),
        ("Audi", "911", None),
    ]
    rows = [
        make_stored_row(
            n, "site1", str(n), make=make, model_raw=raw, model_normalized="old"
        )
        for n, (make, raw, _) in enumerate(models)
    ]
    write_rows(store, LISTINGS, *rows)
    backfill.normalize_models(store, built_in_rules(spark))
    assert set(
        collect_tuples(store.read(LISTINGS), "make", "model_raw", "model_normalized")
    ) == set(models)
