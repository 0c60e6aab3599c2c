"""Test the archive, restore, retract and repair jobs on small synthetic inputs."""

from __future__ import annotations

from datetime import timedelta

import pytest

from lotledger import cli
from lotledger.jobs import requested, upkeep
from lotledger.jobs.dispatch import build_listing_requests
from lotledger.jobs.run import Run
from lotledger.jobs.transform import transform_discovered
from lotledger.plans.models import built_in_rules
from lotledger.queries import runs
from lotledger.queries.workspace import AS_OF, Workspace
from lotledger.schemas import (
    DISCOVERED_LISTINGS,
    LISTINGS,
    RAW_LISTING_HTML,
    RAW_LISTING_JSON,
)
from lotledger.sources.store import Store, Write
from tests.helpers import (
    Stopped,
    assert_rows_equal,
    collect,
    make_df,
    june,
    crash_before_publish,
    collect_tuples,
    write_table,
)
from tests.samples import payload, make_stored_row
from tests.scans import corrupt_row_groups

pytestmark = pytest.mark.usefixtures("interpreted")


@pytest.fixture
def data(spark, tmp_path):
    expired = {"created_at": june(1) - timedelta(microseconds=1), "processed": True}
    documents = {
        "just young enough": {"processed": True},
        "waiting": expired | {"processed": False},
        "lost": expired,
        "lost twice": expired,
        "rejected": expired,
        "due": expired,
    }
    candidates = {
        "lost twice": {"eligible": True, "eligibility_reason": "left over"},
        "rejected": {"eligible": False},
        "due": {"eligible": True, "ingested_at": june(1)},
        "undecided": {},
    }
    loaded_listings = dict.fromkeys(["due", "just young enough", "waiting", "LOST"], {})
    tables = {
        RAW_LISTING_HTML: documents,
        RAW_LISTING_JSON: {"lost": {}},
        DISCOVERED_LISTINGS: candidates,
    }
    for table, rows in (tables | {LISTINGS: loaded_listings}).items():
        write_table(
            tmp_path,
            table,
            [
                make_stored_row(n, "site3", listing_id, **row)
                for n, (listing_id, row) in enumerate(rows.items())
            ],
        )
    return Workspace(spark, str(tmp_path))


def test_only_old_processed_documents_of_loaded_listings_are_archived(spark, data):
    result = runs.archive_documents(spark, data.root)
    assert result.count() == 7
    assert collect_tuples(
        result.filter("archived"), "table_name", "source_listing_id"
    ) == [("raw_listing_html", "due")]


def test_interrupted_archive_resumes_without_data_loss_or_duplicates(data, store):
    archive_store = store
    archive_table = upkeep.ARCHIVE_TABLES[RAW_LISTING_HTML]
    input_rows = collect(data.read(RAW_LISTING_HTML))
    crash_scenarios = [
        (data.store, crash_before_publish(archive_store, 0)),
        (crash_before_publish(data.store, 0), archive_store),
    ]
    for source, target in crash_scenarios:
        with pytest.raises(Stopped):
            upkeep.archive_documents(source, target, data.run)
        data.store.refresh()
        assert_rows_equal(data.store.read(RAW_LISTING_HTML), input_rows)
    for _ in range(2):
        assert (
            cli.main(
                [
                    "--store",
                    data.store.root,
                    "--as-of",
                    str(AS_OF),
                    "archive",
                    "--to",
                    archive_store.root,
                ]
            )
            == 0
        )
        data.store.refresh()
        archive_store.refresh()
        assert_rows_equal(data.store.read(RAW_LISTING_HTML), input_rows[:-1])
        assert_rows_equal(archive_store.read(archive_table), input_rows[-1:])
    data.store.compact([RAW_LISTING_HTML])
    assert data.store.highest_id(RAW_LISTING_HTML) == input_rows[-1]["id"]


def write_rows(store, table, *rows):
    store.commit([Write(table, make_df(store.spark, table.ddl, rows))])


def test_document_restored_by_key_can_be_transformed_and_rearchived(
    spark, store, tmp_path, capsys
):
    archive_store = Store(spark, f"{tmp_path}/archive")
    archive_table = upkeep.ARCHIVE_TABLES[RAW_LISTING_JSON]
    archive_time = AS_OF + timedelta(days=60)
    rows = [
        make_stored_row(
            n, "site2", f"lot{n}", raw_json=payload(mileage=n), processed=True
        )
        for n in range(40)
    ]
    for table in (RAW_LISTING_JSON, LISTINGS):
        write_rows(store, table, *rows)
    upkeep.archive_documents(store, archive_store, Run(archive_time))
    newer_row = rows[1] | {
        "id": 50,
        "created_at": june(2),
        "raw_json": payload(mileage=999),
    }
    pending_row = rows[2] | {"id": 51, "processed": False}
    write_rows(store, RAW_LISTING_JSON, newer_row, pending_row)
    upkeep.archive_documents(store, archive_store, Run(archive_time))
    assert (
        corrupt_row_groups(
            tmp_path / "archive",
            "raw_json",
            unless=lambda row_group: 50 in row_group["id"].to_pylist(),
        )
        == 4
    )

    def run_restore(*listing_ids):
        listing_args = [
            arg for listing_id in listing_ids for arg in ("--listing-id", listing_id)
        ]
        exit_code = cli.main(
            [
                "--store",
                store.root,
                "site2",
                "restore",
                "--archive",
                archive_store.root,
                *listing_args,
            ]
        )
        lines = sorted(capsys.readouterr().out.splitlines()[1:])
        return exit_code, [line.partition("found_in=")[2] for line in lines]

    not_found_message = "nowhere (Raw JSON record not found for listing ID: LOT3)"
    assert run_restore("lot1", "lot2", "lot1", "LOT3") == (
        1,
        [not_found_message, "archive", "store"],
    )
    assert run_restore("lot1") == (0, ["store"])
    store.refresh()
    assert_rows_equal(
        store.read(RAW_LISTING_JSON),
        collect(make_df(spark, RAW_LISTING_JSON.ddl, [newer_row, pending_row])),
    )

    requested.transform_listings(
        store,
        built_in_rules(spark),
        build_listing_requests(spark, "site2", ["lot1"]),
        Run(),
    )
    assert collect_tuples(store.read(LISTINGS), "max(mileage)") == [(999,)]
    upkeep.archive_documents(store, archive_store, Run(archive_time))
    assert collect_tuples(
        archive_store.read(archive_table), "count(*)", "count(DISTINCT id)"
    ) == [(41, 41)]
    assert collect_tuples(store.read(RAW_LISTING_JSON), "id") == [(51,)]


def test_rejected_listing_is_retracted_atomically_and_not_reloaded(
    spark, store, capsys
):
    decisions = {
        "Late": (False, " late "),
        "unexplained": (False, None),
        "late": (True, None),
        "open": (None, None),
    }
    rows = [
        make_stored_row(
            9 - n,
            "site2",
            listing_id,
            eligible=eligible,
            eligibility_reason=reason,
            reason=reason,
        )
        for n, (listing_id, (eligible, reason)) in enumerate(decisions.items())
    ]
    write_rows(store, DISCOVERED_LISTINGS, *rows)
    rows.append(make_stored_row(1, "site3", "Late"))
    for table in upkeep.RETRACTED_TABLES:
        write_rows(store, table, *rows)

    with pytest.raises(Stopped):
        upkeep.retract_rejected(crash_before_publish(store, 0), Run())
    for expected_output in (["site2: Retract summary: listings=2 documents=4"], []):
        assert cli.main(["--store", store.root, "retract"]) == 0
        assert capsys.readouterr().out.splitlines()[1:] == expected_output
        store.refresh()
        for table, quarantine_table in upkeep.RETRACTED_TABLES.items():
            assert_rows_equal(
                store.read(quarantine_table),
                collect(make_df(spark, quarantine_table.ddl, rows[:2])),
            )
            assert_rows_equal(
                store.read(table), collect(make_df(spark, table.ddl, rows[2:]))
            )
    transform_discovered(store, built_in_rules(spark), Run())
    assert collect_tuples(store.read(LISTINGS), "id") == [(1,), (6,), (7,)]
    assert (store.read(DISCOVERED_LISTINGS).count(), store.highest_id(LISTINGS)) == (
        4,
        9,
    )


def test_repair_requeues_rows_idempotently(spark, data):
    assert collect_tuples(
        runs.repair_store(spark, data.root),
        "table_name",
        "source_listing_id",
        "requeued",
    ) == [
        ("discovered_listings", "lost twice", True),
        ("discovered_listings", "undecided", False),
        ("raw_listing_html", "lost twice", True),
        ("raw_listing_html", "lost", True),
        ("raw_listing_html", "waiting", False),
        ("raw_listing_json", "lost", False),
    ]
    assert [upkeep.repair(data.store, Run()).count() for _ in range(2)] == [3, 0]
    assert (
        data.store.read(DISCOVERED_LISTINGS)
        .filter("eligibility_reason IS NOT NULL")
        .isEmpty()
    )
