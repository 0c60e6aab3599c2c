"""End-to-end streaming pipeline: ingest all landed data into one store, then transform the pending records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotledger.jobs.run import Run
from lotledger.jobs.transform import transform_discovered
from lotledger.plans.models import load_rules
from lotledger.schemas import INDEX_PAGES, LISTING_CHANGES
from lotledger.sites import SITE1, SITE2, HtmlSite, JsonSite
from lotledger.sources.folder import TableFolder
from lotledger.sources.store import Store
from lotledger.streaming import discovery, ingest, listings
from lotledger.streaming.sink import Sink


def run_streams(
    store: Store,
    landing: TableFolder,
    run: Run,
    html_site: HtmlSite = SITE1,
    json_site: JsonSite = SITE2,
    **options: object,
) -> DataFrame:
    """Stream index pages, both fetch logs and staged records in sequence, each to completion, then run the transform.

    Each stream resumes from its checkpoint, so call this again after an interruption, or with a new run when
    more data has arrived. ``options`` are passed to the file sources. Returns the transform summaries.
    """
    sink = Sink(store, as_of=run.as_of)
    sites = (html_site, json_site)
    rules = load_rules(landing)
    discovery.stream_discovery(
        sink, landing.stream(INDEX_PAGES, **options), landing, sites
    ).awaitTermination()
    ingest.stream_fetches(
        sink, landing.stream(html_site.log_table, **options), html_site
    ).awaitTermination()
    ingest.stream_visits(
        sink, landing.stream(json_site.log_table, **options), json_site
    ).awaitTermination()
    listings.stream_changes(
        sink, landing.stream(LISTING_CHANGES, **options), rules, sites
    ).awaitTermination()
    return transform_discovered(store, rules, run, sites)
