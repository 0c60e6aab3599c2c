"""Discovery job: scan the landed index pages and upsert their candidates into discovered_listings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.jobs import writes
from lotledger.jobs.run import Run, get_job_name, with_summary
from lotledger.plans import discovery
from lotledger.plans.requests import accepted
from lotledger.schemas import INDEX_PAGES, REJECTS, RUN_REQUESTS, RUN_SUMMARIES
from lotledger.sites import SITES, Site
from lotledger.sources.folder import TableFolder
from lotledger.sources.scratch import stage
from lotledger.sources.store import Store, Write

JOB = "discover"
COUNTERS = ("inspected", "newly_discovered", "existing_or_updated", "failed")


def discover(
    store: Store,
    landing: TableFolder,
    run: Run,
    sites: Sequence[Site] = SITES,
    *,
    scrape_date: date | str | None = None,
    max_candidates: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Process the landed discover requests for ``sites`` and return one summary per request.

    ``scrape_date`` (the earliest end date to include) and ``max_candidates`` override the values in
    the requests. Invalid items and pages are written to the rejects table, and candidates saved
    before them are kept. A ``dry_run`` records summaries and rejects but saves no candidates.
    """
    job_name = get_job_name(JOB, dry_run)
    options = {"scrape_date": _to_date(scrape_date), "max_candidates": max_candidates}
    overrides = {
        name: F.lit(value) for name, value in options.items() if value is not None
    }
    run = run.with_options(sites, landing.root, options)

    def build_writes() -> list[Write]:
        requests_df = accepted(
            landing.read(RUN_REQUESTS).withColumns(overrides), "discover", sites
        )
        items_df = stage(
            discovery.requested_items(requests_df, landing.read(INDEX_PAGES), sites)
        )
        visited_df = stage(discovery.filter_reached_items(items_df))
        merged_df = stage(
            writes.merge_candidate_updates(
                store, discovery.saves_per_listing(visited_df), sites, run
            )
        )
        counts_df = discovery.aggregate_listing_saves(
            requests_df,
            visited_df,
            merged_df.filter("id IS NULL").select("first_save.run_id"),
        )
        counts_df = counts_df.withColumnsRenamed(
            {"run_id": "request_id", "stop_reason": "outcome"}
        )
        audit_writes = [
            run.record(
                RUN_SUMMARIES,
                job_name,
                with_summary(
                    counts_df, "Discovery", COUNTERS, {"newly_discovered": "new"}
                ),
            ),
            run.record(REJECTS, job_name, discovery.build_rejects(visited_df)),
        ]
        return (
            audit_writes
            if dry_run
            else [*audit_writes, writes.save_candidates(store, merged_df)]
        )

    run.commit_once(store, job_name, build_writes)
    return run.recorded(store, job_name)


def _to_date(value: date | str | None) -> date | None:
    if isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(value, datetime) or not isinstance(value, date | None):
        raise TypeError(
            f"scrape_date takes a date or its ISO text, not {type(value).__name__}"
        )
    return value
