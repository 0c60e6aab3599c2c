"""Daily pipeline that loads landed index pages and documents into the listings table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.jobs.discover import discover
from lotledger.jobs.ingest import ingest_discovered
from lotledger.jobs.run import Run
from lotledger.jobs.transform import transform_discovered
from lotledger.plans.models import load_rules
from lotledger.sites import SITES, Site
from lotledger.sources.folder import TableFolder
from lotledger.sources.store import Store


def run_daily(
    store: Store, landing: TableFolder, run: Run, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Run the discover, ingest and transform stages in sequence and return their summaries.

    Each stage is one commit. After a failure, rerun with the same run id to resume from the first
    uncommitted stage, so that every change is applied exactly once. Ingest and transform reuse the
    documents they had already read and the tables they had already written.
    """
    discover(store, landing, run, sites)
    ingest_discovered(store, landing, run, sites)
    transform_discovered(store, load_rules(landing), run, sites)
    return run.recorded(store)
