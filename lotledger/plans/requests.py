"""Validate job requests and apply their defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import to_utc_date
from lotledger.functions.rules import first_failure_message
from lotledger.sites import SITES, Site

LISTING_COMMANDS = ("ingest", "transform", "run")
QUEUE_COMMANDS = ("ingest-discovered", "transform-discovered")
COMMANDS = ("discover", *LISTING_COMMANDS, *QUEUE_COMMANDS)


def route(requests: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Set ``error`` on invalid requests, and job, cutoff, row_limit and idle on valid ones.

    A null ``row_limit`` means no limit; zero or less marks the request as idle.
    """
    site = requests["source_site"]
    command = requests["command"]
    error = first_failure_message(
        (
            site.isNull() | ~site.isin([known_site.name for known_site in sites]),
            "unknown source",
        ),
        (command.isNull() | ~command.isin(*COMMANDS), "unknown command"),
        (
            command.isin(*LISTING_COMMANDS)
            & F.expr("coalesce(source_listing_id, '') = ''"),
            "listing id required",
        ),
    )
    is_discover = command == "discover"
    row_limit = F.when(is_discover, requests["max_candidates"]).when(
        command.isin(*QUEUE_COMMANDS), requests["batch_size"]
    )
    options = {
        "job": F.concat_ws(":", site, command),
        "cutoff": F.when(
            is_discover, F.coalesce("scrape_date", to_utc_date("requested_at"))
        ),
        "row_limit": row_limit,
        "idle": (row_limit <= 0).eqNullSafe(True),
    }
    is_accepted = F.expr("error IS NULL")
    return requests.withColumn("error", error).withColumns(
        {name: F.when(is_accepted, value) for name, value in options.items()}
    )


def accepted(
    requests: DataFrame, command: str, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Return the routed requests for ``command`` that pass validation."""
    return route(requests.filter(requests["command"] == command), sites).filter(
        "error IS NULL"
    )
