"""Drain the transform backlog in bounded batches, with one commit per batch.

Each batch takes the oldest unprocessed documents. Failed documents stay unprocessed, so they count
toward the size of every later batch, and a site stops after the first batch that loads nothing.
Failures are deterministic, so the backlog is parsed once and a batch is a range of queue positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotledger.jobs import transform, writes
from lotledger.jobs.run import Run, count_per_site, with_summary
from lotledger.operators.keyed import latest_per_key
from lotledger.plans.conform import conform
from lotledger.schemas import LISTING_KEY, LISTINGS, REJECTS, RUN_SUMMARIES
from lotledger.sites import SITES, Site
from lotledger.sources.folder import create_local_dataframe
from lotledger.sources.scratch import scratch_space, stage
from lotledger.sources.store import Store, Write

JOB = "drain"
_OUTCOME_CONDITIONS = {
    "loaded": "stage IS NULL",
    "transform_failed": "stage = 'transform'",
    "load_failed": "stage = 'load'",
}
COUNTERS = ("batch_no", "batch_size", "selected", *_OUTCOME_CONDITIONS, "remaining")


@dataclass
class _SiteProgress:
    """Drain progress for a site. Counters describe its last batch, which ended at queue position ``reached``."""

    batch_size: int
    remaining: int
    batch_no: int = 0
    reached: int = 0
    loaded: int = 0
    transform_failed: int = 0
    load_failed: int = 0

    @property
    def selected(self) -> int:
        return self.loaded + self.transform_failed + self.load_failed

    @property
    def next_end(self) -> int:
        """The last queue position of the next batch, counting earlier failures toward the batch size."""
        return self.reached + self.batch_size - self.transform_failed - self.load_failed

    def advance(self, new_counts: Row) -> None:
        self.batch_no += 1
        self.reached = self.next_end
        self.loaded = new_counts.loaded
        self.remaining -= new_counts.loaded
        self.transform_failed += new_counts.transform_failed
        self.load_failed += new_counts.load_failed


def drain_transform_queue(
    store: Store,
    rules_df: DataFrame,
    run: Run,
    sites: Sequence[Site] = SITES,
    *,
    parts: int = 3,
) -> DataFrame:
    """Transform each site's backlog in batches of 1/``parts`` of its size and return a summary per batch.

    Rerunning an interrupted job with the same run id resumes with the same batch size and numbering.
    """
    store.refresh()
    with scratch_space(store.spark):
        documents_by_site = {
            site: transform.get_pending_documents(store, site, numbered=True)
            for site in sites
        }
        conformed_df = stage(conform(documents_by_site, rules_df, keep=["queue_pos"]))
        valid_df = conformed_df.filter("stage IS NULL")
        listings_df = writes.load_listings(store, valid_df, run).rows
        listings_df = stage(
            listings_df.join(valid_df.select(*LISTING_KEY, "queue_pos"), LISTING_KEY)
        )

        unreported_df = conformed_df.join(
            run.recorded(store, JOB, table=REJECTS), LISTING_KEY, "left_anti"
        )
        progress_by_site = _restore_progress(
            conformed_df, run.recorded(store, JOB), sites, parts
        )
        while progress_by_site:
            batch_filter = " OR ".join(
                f"(source_site = '{name}' AND queue_pos > {progress.reached} AND queue_pos <= {progress.next_end})"
                for name, progress in progress_by_site.items()
            )
            active_sites = [site for site in sites if site.name in progress_by_site]
            for counts in count_per_site(
                conformed_df.filter(batch_filter), active_sites, _OUTCOME_CONDITIONS
            ).collect():
                progress_by_site[counts.source_site].advance(counts)
            batch_df = listings_df.filter(batch_filter)
            batch_writes = [
                Write(LISTINGS, batch_df),
                *[
                    Write(site.raw_table.marks, site.own(batch_df))
                    for site in active_sites
                ],
                transform.failures(unreported_df.filter(batch_filter), run, JOB),
                _build_summary_write(store, progress_by_site, run),
            ]
            store.commit(run.dated(batch_writes))
            progress_by_site = {
                name: progress
                for name, progress in progress_by_site.items()
                if progress.loaded
            }
    return run.recorded(store, JOB)


def _restore_progress(
    conformed_df: DataFrame, summaries_df: DataFrame, sites: Sequence[Site], parts: int
) -> dict[str, _SiteProgress]:
    """Restore the progress of each unfinished site from the summaries recorded by this run."""
    last_batches_df = latest_per_key(
        summaries_df.select("source_site", "counters"),
        ["source_site"],
        [F.expr("counters['batch_no']")],
    )
    backlogs_df = count_per_site(conformed_df, sites, {"waiting": "true"}).join(
        last_batches_df, "source_site", "left"
    )
    progress_by_site = {}
    for name, pending_count, last_batch in backlogs_df.collect():
        if last_batch is None:
            progress_by_site[name] = _SiteProgress(
                batch_size=math.ceil(pending_count / parts), remaining=pending_count
            )
        elif last_batch["loaded"]:
            progress_by_site[name] = _SiteProgress(
                batch_size=last_batch["batch_size"],
                remaining=pending_count,
                batch_no=last_batch["batch_no"],
            )
    return progress_by_site


def _build_summary_write(
    store: Store, progress_by_site: dict[str, _SiteProgress], run: Run
) -> Write:
    counters = {
        counter: [getattr(progress, counter) for progress in progress_by_site.values()]
        for counter in COUNTERS
    }
    ddl = ", ".join(
        ["source_site string", *[f"{counter} bigint" for counter in COUNTERS]]
    )
    counts_df = create_local_dataframe(
        store.spark, ddl, source_site=list(progress_by_site), **counters
    )
    return run.record(RUN_SUMMARIES, JOB, with_summary(counts_df, "Drain", COUNTERS))
