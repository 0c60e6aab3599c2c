"""Single entry point for dispatching jobs by source and command name."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs import requested
from lotledger.jobs.discover import discover
from lotledger.jobs.ingest import ingest_discovered
from lotledger.jobs.run import Run
from lotledger.jobs.transform import transform_discovered
from lotledger.plans.models import load_rules
from lotledger.plans.requests import COMMANDS, LISTING_COMMANDS
from lotledger.sites import SITES, Site
from lotledger.sources.folder import TableFolder, create_local_dataframe
from lotledger.sources.store import Store


class InvalidJobRequestError(ValueError):
    """Raised when a job request fails validation, before any data is read or written."""


def run_job(
    spark: SparkSession,
    source: str,
    command: str,
    *,
    store_path: str,
    landing_path: str,
    run: Run | None = None,
    listing_ids: Sequence[str] = (),
    scrape_date: date | str | None = None,
    max_candidates: int | None = None,
    batch_size: int | None = None,
    known_sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Run a command for a source and return its summaries. Options for other commands are ignored.

    A limit of zero or less is not an error: the job is a no-op and reports zero counts.
    """
    sites = [site for site in known_sites if site.name == source]
    if not sites:
        raise InvalidJobRequestError("unknown source")
    if command not in COMMANDS:
        raise InvalidJobRequestError("unknown command")
    if command in LISTING_COMMANDS and not (listing_ids and all(listing_ids)):
        raise InvalidJobRequestError("listing id required")

    store = Store(spark, store_path)
    landing = TableFolder(spark, landing_path)
    run = run or Run()
    match command:
        case "discover":
            return discover(
                store,
                landing,
                run,
                sites,
                scrape_date=scrape_date,
                max_candidates=max_candidates,
            )
        case "ingest-discovered":
            return ingest_discovered(store, landing, run, sites, batch_size=batch_size)
        case "transform-discovered":
            return transform_discovered(
                store, load_rules(landing), run, sites, batch_size=batch_size
            )
        case "ingest":
            return requested.ingest_listings(
                store,
                landing,
                build_listing_requests(spark, source, listing_ids),
                run,
                sites,
            )
        case "transform":
            requests_df = build_listing_requests(spark, source, listing_ids)
            return requested.transform_listings(
                store, load_rules(landing), requests_df, run, sites
            )
        case _:
            requests_df = build_listing_requests(spark, source, listing_ids)
            return requested.run_listings(
                store, landing, load_rules(landing), requests_df, run, sites
            )


def build_listing_requests(
    spark: SparkSession, source: str, listing_ids: Sequence[str]
) -> DataFrame:
    """Build one request row per listing id for ``source``, with ``run_id`` numbered from 1."""
    return create_local_dataframe(
        spark,
        "run_id bigint, source_site string, source_listing_id string",
        run_id=list(range(1, len(listing_ids) + 1)),
        source_site=[source] * len(listing_ids),
        source_listing_id=list(listing_ids),
    )
