"""Test that a restarted job reuses checkpointed work as long as it is still valid. All data is synthetic."""

from __future__ import annotations

import pytest

from lotledger.jobs.ingest import ingest_discovered
from lotledger.jobs.run import PROGRESS, Run
from lotledger.jobs.transform import transform_discovered
from lotledger.plans.models import built_in_rules
from lotledger.schemas import (
    DISCOVERED_LISTINGS,
    LISTINGS,
    RAW_LISTING_JSON,
    RESPONSE_LOG,
    Table,
)
from lotledger.sites import SITE2
from lotledger.sources.folder import TableFolder
from lotledger.sources.store import Store, Write
from tests.helpers import (
    Stopped,
    make_df,
    june,
    crash_before_publish,
    collect_tuples,
    write_table,
)
from tests.samples import payload, make_response, make_stored_row
from tests.scans import corrupt_row_groups

pytestmark = pytest.mark.usefixtures("interpreted")

STAMPS_TABLE = Table("stamps", "attempt int, at timestamp")
RUN = Run(june(21), "morning")


@pytest.fixture
def landing(spark, store, tmp_path) -> TableFolder:
    """Return the landing folder of an ingest job that was interrupted just before its commit."""
    store.commit(
        [
            Write(
                DISCOVERED_LISTINGS,
                make_df(
                    spark, DISCOVERED_LISTINGS.ddl, [make_stored_row(1, "site2", "Ab")]
                ),
            )
        ]
    )
    write_table(
        tmp_path / "landing",
        RESPONSE_LOG,
        [make_response(1, 1, "Ab", payload(mileage=1))],
        "first",
    )
    folder = TableFolder(spark, tmp_path / "landing")
    with pytest.raises(Stopped):
        ingest_discovered(crash_before_publish(store, commits=0), folder, RUN, [SITE2])
    return folder


def stamp(store, attempt, run=RUN, on_plan=lambda: None):
    """Run a resumable job and return its output rows, which record the attempt that computed them."""

    def plan_writes(df):
        on_plan()
        return [Write(STAMPS_TABLE, df.withColumn("at", run.time))]

    run.commit_resumably(
        store,
        "stamp",
        lambda: make_df(store.spark, "attempt int", [(attempt,)]),
        plan_writes,
    )
    return collect_tuples(store.read(STAMPS_TABLE), "attempt", "at")


def interrupt_first_attempt(store):
    with pytest.raises(Stopped):
        stamp(crash_before_publish(store, commits=0), 1)


def test_restart_does_not_reread_documents_or_rewrite_tables(
    spark, store, landing, tmp_path
):
    assert corrupt_row_groups(tmp_path / "landing", "body")
    ingest_discovered(store, landing, RUN, [SITE2])
    with pytest.raises(Stopped):
        transform_discovered(
            crash_before_publish(store, commits=0), built_in_rules(spark), RUN, [SITE2]
        )
    assert corrupt_row_groups(tmp_path / "store" / RAW_LISTING_JSON.name, "raw_json")
    transform_discovered(store, built_in_rules(spark), RUN, [SITE2])
    assert collect_tuples(store.read(LISTINGS), "source_listing_id", "mileage") == [
        ("Ab", 1)
    ]
    assert collect_tuples(store.read(RAW_LISTING_JSON), "processed") == [(True,)]
    assert RUN.recorded(store).count() == 2
    for table in (RAW_LISTING_JSON, LISTINGS):
        assert len(list((tmp_path / "store" / table.name).glob("*/commit=*"))) == 1


def test_restart_picks_up_newly_landed_data(store, landing, tmp_path):
    newer_response = make_response(2, 1, "Ab", payload(mileage=2), captured_at=june(3))
    write_table(tmp_path / "landing", RESPONSE_LOG, [newer_response], "second")
    ingest_discovered(store, landing, RUN, [SITE2])
    assert collect_tuples(store.read(RAW_LISTING_JSON), "raw_json") == [
        (newer_response["body"],)
    ]


def test_restart_reuses_checkpoint_and_writes_new_run_timestamp(store):
    interrupt_first_attempt(store)
    assert stamp(store, 2, Run(june(22), RUN.id)) == [(1, june(22))]


def test_commit_by_another_job_invalidates_checkpoint(store):
    interrupt_first_attempt(store)
    store.commit_once("another job", list)
    assert stamp(store, 2) == [(2, june(21))]


@pytest.mark.parametrize(("folder", "attempt"), [(PROGRESS, 2), (STAMPS_TABLE.name, 1)])
def test_restart_rebuilds_folder_with_missing_file(store, tmp_path, folder, attempt):
    interrupt_first_attempt(store)
    max(
        (tmp_path / "store" / folder).rglob("*.parquet"),
        key=lambda file: file.stat().st_size,
    ).unlink()
    assert stamp(store, 2) == [(attempt, june(21))]


def test_restart_is_noop_when_earlier_attempt_commits_concurrently(
    spark, store, tmp_path
):
    def finish_first_attempt():
        stamp(Store(spark, store.root), 1)
        for file in list((tmp_path / "store" / PROGRESS).rglob("*.parquet")):
            file.unlink()

    interrupt_first_attempt(store)
    assert stamp(store, 2, Run(june(22), RUN.id), finish_first_attempt) == [
        (1, june(21))
    ]


def test_uninterrupted_job_leaves_no_checkpoint_data(store, tmp_path):
    assert stamp(store, 1) == [(1, june(21))]
    assert not list((tmp_path / "store" / PROGRESS).rglob("*.parquet"))
