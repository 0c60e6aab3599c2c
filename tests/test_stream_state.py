"""Test that each micro-batch reads only the state its rows need, not the full history. All data is synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from lotledger.plans.models import built_in_rules
from lotledger.schemas import (
    FETCH_LOG,
    LISTING_CHANGES,
    LISTINGS,
    QUARANTINED_CHANGES,
    RAW_LISTING_JSON,
    RESPONSE_LOG,
)
from lotledger.sources.folder import TableFolder
from lotledger.sources.scratch import stage
from lotledger.sources.store import Write
from lotledger.streaming import ingest, listings, monitors, standings
from lotledger.streaming.sink import Sink
from tests.helpers import (
    CrashAfterCommit,
    collect,
    make_df,
    june,
    crash_before_publish,
    collect_tuples,
    write_table,
)
from tests.samples import (
    make_staged_change,
    fetch,
    page,
    payload,
    make_response,
    make_stored_row,
)
from tests.scans import corrupt_row_groups

pytestmark = pytest.mark.usefixtures("interpreted")


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends a file to a landing table and returns the table's streaming DataFrame."""

    def append_file(table, *rows):
        write_table(
            tmp_path, table, rows, f"part-{len(list(tmp_path.glob('*.parquet/*')))}"
        )
        return TableFolder(spark, tmp_path).stream(table)

    return append_file


def load(store, changes, day):
    query = listings.stream_changes(
        Sink(store, as_of=june(day)), changes, built_in_rules(store.spark)
    )
    query.awaitTermination()
    return query


def make_visit_response(visit_id, listing_id="a"):
    return make_response(
        visit_id,
        5,
        listing_id,
        payload(mileage=visit_id),
        captured_at=june(visit_id, 12),
    )


def get_retained_documents(store, responses):
    ingest.stream_visits(Sink(store), responses).awaitTermination()
    return sorted(
        document
        for (document,) in collect_tuples(store.read(RAW_LISTING_JSON), "raw_json")
    )


def test_load_stream_queries_state_store_only_for_batch_keys(store, land, tmp_path):
    load(
        store,
        land(
            LISTING_CHANGES,
            *[make_staged_change(100 + i, f"lot{i}", sale_price=1) for i in range(50)],
        ),
        10,
    )
    assert corrupt_row_groups(
        tmp_path / "store" / listings.LOADED_VERSIONS.name, "source_listing_id"
    )

    older = make_staged_change(1, "lot0", sale_price=2)
    duplicate = make_staged_change(101, "lot1", sale_price=1)
    newer = make_staged_change(200, "lot2")
    (state,) = load(
        store, land(LISTING_CHANGES, older, duplicate, newer), 11
    ).lastProgress.stateOperators
    assert (
        state.numRowsTotal,
        state.numRowsUpdated,
        state.customMetrics["rocksdbPutCount"],
    ) == (50, 3, 3)
    changed_df = store.read(LISTINGS).filter(
        "sale_price != 1 OR updated_at != created_at"
    )
    assert collect_tuples(changed_df, "source_listing_id", "updated_at") == [
        ("lot2", june(11))
    ]


def test_load_stream_applies_changes_exactly_once_across_restarts(spark, store, land):
    changes = land(
        LISTING_CHANGES,
        make_staged_change(5, sale_price=5),
        make_staged_change(9, sold=None),
    )
    for crashing_store in (
        crash_before_publish(store, commits=0),
        CrashAfterCommit(spark, store.root),
    ):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            load(crashing_store, changes, 10)
    load(
        store,
        land(
            LISTING_CHANGES,
            make_staged_change(4, sale_price=4),
            make_staged_change(9, sold=None),
            make_staged_change(3, None),
        ),
        11,
    )
    assert collect_tuples(store.read(LISTINGS), "sale_price", "updated_at") == [
        (5, june(10))
    ]
    assert collect_tuples(store.read(QUARANTINED_CHANGES), "change_id") == [(3,), (9,)]


def test_market_totals_look_up_only_versions_superseded_by_batch(store, land, tmp_path):
    def update_totals(*changes):
        monitors.stream_market_totals(
            Sink(store), land(LISTING_CHANGES, *changes)
        ).awaitTermination()
        return collect_tuples(
            store.read(monitors.MARKET_TOTALS), "make_key", "listing_count", "turnover"
        )

    assert update_totals(
        *[make_staged_change(100 + i, f"lot{i}", sale_price=1) for i in range(50)]
    ) == [("varnholt", 50, 50)]
    versions_dir = tmp_path / "store" / monitors.COUNTED_VERSIONS.name
    assert (
        corrupt_row_groups(
            versions_dir,
            "source_listing_id",
            unless=lambda row_group: 107 in row_group["change_id"].to_pylist(),
        )
        == 3
    )
    corrected = make_staged_change(200, "lot7", make="Kestrune", sale_price=9)
    stale = make_staged_change(1, "lot8", sale_price=5)
    assert update_totals(
        corrected, stale, make_staged_change(201, "new", sale_price=3)
    ) == [("kestrune", 1, 9), ("varnholt", 50, 52)]


def test_fetches_are_counted_once_across_restarts_without_history_table(
    spark, store, land
):
    first, older, rejected = (
        fetch(n, "1994-a", page(country=c))
        for n, c in ((5, "USA"), (4, "USA"), (6, "CAN"))
    )
    fetches = land(FETCH_LOG, first, first)
    for crashing_store in (
        crash_before_publish(store, commits=0),
        CrashAfterCommit(spark, store.root),
    ):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            ingest.stream_fetches(Sink(crashing_store), fetches).awaitTermination()
    ingest.stream_fetches(
        Sink(store), land(FETCH_LOG, first, older, rejected)
    ).awaitTermination()
    summary_columns = [
        "documents",
        "newest.attempt_id AS newest",
        "newest.eligible",
        "kept.attempt_id AS kept",
    ]
    assert collect_tuples(store.read(ingest.LISTING_VERDICTS), *summary_columns) == [
        (3, 6, False, 5)
    ]
    assert not store.has(ingest.EVALUATED_ATTEMPTS)


def test_visit_history_is_read_only_when_late_response_invalidates_latest_visit(
    store, land, tmp_path, monkeypatch
):
    def ingest_responses(*responses):
        history_reads.clear()
        ingest.stream_visits(
            Sink(store), land(RESPONSE_LOG, *responses)
        ).awaitTermination()
        ((document_count, retained_id),) = collect_tuples(
            store.read(ingest.LISTING_VERDICTS), "documents", "kept.attempt_id"
        )
        assert collect_tuples(store.read(RAW_LISTING_JSON), "raw_json") == [
            (payload(mileage=retained_id),)
        ]
        return document_count, retained_id, bool(history_reads)

    def spy_read(table, matching=None, where="true"):
        if table is ingest.EVALUATED_ATTEMPTS and where == "true":
            history_reads.append(matching)
        return original_read(table, matching, where)

    history_reads, original_read = [], store.read
    monkeypatch.setattr(store, "read", spy_read)
    assert ingest_responses(
        make_visit_response(1), make_visit_response(2), make_visit_response(3)
    ) == (3, 3, False)
    assert ingest_responses(make_visit_response(4), make_visit_response(2)) == (
        4,
        4,
        False,
    )
    late_photo = make_response(
        4, 1, "a", "", url="https://site2.example/photo", captured_at=june(4, 11)
    )
    assert ingest_responses(late_photo, make_response(3, 4, "a", "{")) == (3, 4, False)

    payloads_dir = tmp_path / "store" / ingest.FALLBACK_PAYLOADS.name
    assert ingest_responses(make_visit_response(9)) == (4, 9, False)
    assert (
        corrupt_row_groups(
            payloads_dir,
            "document",
            unless=lambda row_group: row_group["attempt_id"].to_pylist() != [4],
        )
        == 1
    )
    assert ingest_responses(
        make_response(4, 4, "a", "{"), make_response(9, 4, "a", None, status=500)
    ) == (2, 2, True)


def test_payload_is_saved_as_fallback_only_when_superseded(store, land):
    def get_fallback_payloads():
        return collect_tuples(
            store.read(ingest.FALLBACK_PAYLOADS), "attempt_id", "document"
        )

    get_retained_documents(
        store,
        land(
            RESPONSE_LOG,
            make_visit_response(1),
            make_visit_response(2),
            make_visit_response(3, "b"),
        ),
    )
    assert get_fallback_payloads() == [(1, payload(mileage=1))]
    second_response = make_response(
        3, 6, "b", payload(mileage=30), captured_at=june(3, 12)
    )
    get_retained_documents(
        store,
        land(
            RESPONSE_LOG,
            make_visit_response(4),
            make_visit_response(3, "b"),
            second_response,
        ),
    )
    assert get_fallback_payloads() == [(1, payload(mileage=1)), (2, payload(mileage=2))]
    assert get_retained_documents(
        store, land(RESPONSE_LOG, make_response(4, 4, "a", "{"))
    ) == [payload(mileage=2), payload(mileage=3)]


def test_invalidating_visit_restores_state_written_by_another_job(spark, store, land):
    get_retained_documents(
        store, land(RESPONSE_LOG, make_visit_response(1), make_visit_response(2, "b"))
    )
    rows = [
        make_stored_row(50 + i, "site2", listing_id, raw_json=payload(mileage=50))
        for i, listing_id in enumerate("ab")
    ]
    table = RAW_LISTING_JSON
    upserts_df, deletes_df = (
        make_df(spark, table.ddl, [{name: row[name] for name in table.columns}])
        for row in rows
    )
    store.commit([Write(table, upserts_df, deleted=deletes_df)])
    assert get_retained_documents(
        store, land(RESPONSE_LOG, make_visit_response(3), make_visit_response(4, "b"))
    ) == [payload(mileage=3), payload(mileage=4)]
    late_responses = [make_response(3, 4, "a", "{"), make_response(4, 4, "b", "{")]
    assert get_retained_documents(store, land(RESPONSE_LOG, *late_responses)) == [
        payload(mileage=50)
    ]


def test_incremental_summary_is_correct_unless_flagged_needs_history(spark):
    def merge_batch(summaries_df, changed_keys, counted_keys):
        rows = [
            (*key, *state[key], None, "", key in counted_keys) for key in changed_keys
        ]
        return stage(standings.merge_summaries(summaries_df, make_df(spark, ddl, rows)))

    def compute_expected_summary(listing_id):
        visits = sorted(
            (attempted_at, key[2], eligible)
            for key, (attempted_at, eligible) in state.items()
            if key[1] == listing_id
        )
        evaluated_ids = [
            visit_id for _, visit_id, eligible in visits if eligible is not None
        ]
        return (
            len(evaluated_ids),
            [None, *evaluated_ids][-1],
            [None, *[visit_id for _, visit_id, eligible in visits if eligible]][-1],
        )

    ddl = """source_site string, source_listing_id string, attempt_id bigint, attempted_at timestamp, eligible boolean,
             reason string, fingerprint string, counted boolean"""
    rng, state, recompute_rates = random.Random(0), {}, []
    visit_keys = [
        ("site2", str(listing_id), visit_id)
        for listing_id in range(150)
        for visit_id in range(6)
    ]
    summaries_df = make_df(
        spark,
        f"source_site string, source_listing_id string, {standings.SUMMARY_DDL}",
        [],
    )
    for _ in range(6):
        counted_keys, changed_keys = {
            key for key in state if state[key][1] is not None
        }, rng.sample(visit_keys, 200)
        state |= {
            key: (june(rng.randrange(1, 5)), rng.choice([True, True, False, None]))
            for key in changed_keys
        }
        batch_df = merge_batch(summaries_df, changed_keys, counted_keys)
        recompute_ids = {
            listing_id
            for (listing_id,) in collect_tuples(
                batch_df.filter("needs_history"), "source_listing_id"
            )
        }
        recomputed_df = merge_batch(
            summaries_df.limit(0), [key for key in state if key[1] in recompute_ids], ()
        )
        unchanged_df = summaries_df.join(batch_df, "source_listing_id", "left_anti")
        summaries_df = stage(
            unchanged_df.unionByName(
                batch_df.union(recomputed_df)
                .filter("NOT needs_history")
                .drop("needs_history")
            )
        )
        recompute_rates.append(len(recompute_ids) / batch_df.count())
        for row in collect(summaries_df):
            attempt_ids = [
                row[column] and row[column]["attempt_id"]
                for column in ("newest", "kept")
            ]
            assert (row["documents"], *attempt_ids) == compute_expected_summary(
                row["source_listing_id"]
            )
    assert recompute_rates[0] == 0 < recompute_rates[-1] < 0.5
