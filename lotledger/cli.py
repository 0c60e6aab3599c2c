"""Command-line entry point for running jobs directly or through spark-submit."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from lotledger.jobs import recovery, requested, upkeep
from lotledger.jobs.daily import run_daily
from lotledger.jobs.dispatch import build_listing_requests, run_job
from lotledger.jobs.run import Run
from lotledger.plans.discovery import ABORTED_STATES
from lotledger.plans.requests import LISTING_COMMANDS, QUEUE_COMMANDS
from lotledger.schemas import REJECTS, STORED_TABLES
from lotledger.session import build_session
from lotledger.sites import SITE1, SITE2, SITES
from lotledger.sources.folder import TableFolder
from lotledger.sources.store import Store
from lotledger.streaming.full_run import run_streams


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotledger",
        description="Keep a table of completed vehicle auctions current.",
    )
    parser.add_argument(
        "--store", required=True, help="the folder of the stored tables"
    )
    parser.add_argument(
        "--landing",
        default=".",
        help="the folder of the landed input and the lookup tables",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the run time, with its offset (default: now)",
    )
    parser.add_argument("--run-id", help="repeat the id of a stopped run to finish it")
    parser.add_argument(
        "--time-zone",
        default="UTC",
        help=f"the zone in which {SITE1.name} end times become dates",
    )
    targets = parser.add_subparsers(dest="target", required=True)
    targets.add_parser("daily", help="discover, ingest and transform for all sites")
    compact = targets.add_parser(
        "compact", help="fold the changes of the stored tables into them"
    )
    compact.add_argument(
        "--buckets",
        type=int,
        help="how many buckets the raw tables are to have from now on",
    )
    targets.add_parser(
        "stream", help="take all that has landed since the last time, then transform"
    )
    targets.add_parser(
        "repair",
        help="requeue what was accepted but not ingested, or processed but not loaded",
    )
    targets.add_parser(
        "retract", help="quarantine the listings and documents of rejected candidates"
    )
    targets.add_parser(
        recovery.JOB,
        help="request new crawls for those that broke off and were not made up for",
    )
    targets.add_parser(
        "rejects", help="list what the run with --run-id has turned away"
    )
    archive = targets.add_parser(
        "archive", help="move old documents of loaded listings to another store"
    )
    archive.add_argument("--to", required=True, help="the folder of the archive")
    archive.add_argument("--retention-days", type=int, default=upkeep.RETENTION.days)
    for site in SITES:
        commands = targets.add_parser(
            site.name, help=f"one job for {site.host}"
        ).add_subparsers(dest="command")
        commands.required = True
        discover = commands.add_parser("discover")
        discover.add_argument("--scrape-date", type=date.fromisoformat)
        discover.add_argument("--max-candidates", type=int)
        restore = commands.add_parser("restore")
        restore.add_argument(
            "--archive", required=True, help="the folder of the archive"
        )
        for command in (*map(commands.add_parser, LISTING_COMMANDS), restore):
            command.add_argument(
                "--listing-id", dest="listing_ids", action="append", required=True
            )
        for command in QUEUE_COMMANDS:
            commands.add_parser(command).add_argument("--batch-size", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job selected by the command-line arguments and print its summary lines.

    Returns 1 if a requested listing failed or a crawl aborted on a bad page, otherwise 0. Successful
    work is persisted in either case.
    """
    options = {
        name: value
        for name, value in vars(_parser().parse_args(argv)).items()
        if value is not None
    }
    target, store_path, landing_path = (
        options.pop(name) for name in ("target", "store", "landing")
    )
    default_run = Run()
    run = Run(
        options.pop("as_of", default_run.as_of), options.pop("run_id", default_run.id)
    )
    sites = (replace(SITE1, time_zone=options.pop("time_zone")), SITE2)

    spark = build_session()
    store = Store(spark, store_path, options.get("buckets"))
    landing = TableFolder(spark, landing_path)
    print(f"Run {run.id}", flush=True)
    match target:
        case "compact":
            store.compact(STORED_TABLES)
        case "archive":
            upkeep.archive_documents(
                store,
                Store(spark, options["to"]),
                run,
                timedelta(options["retention_days"]),
            )
        case "repair":
            print(f"Repair summary: requeued={upkeep.repair(store, run).count()}")
        case "retract":
            return _report_summaries(upkeep.retract_rejected(store, run))
        case recovery.JOB:
            unresolved_df = recovery.retry_failed_discovers(
                store, landing, run, sites
            ).dropna(subset="retry_cutoff")
            for site, cutoff, count in (
                unresolved_df.groupBy("source_site", "retry_cutoff").count().collect()
            ):
                print(f"{site}: Retry summary: failed={count} scrape_date={cutoff}")
        case "rejects":
            for reject in run.recorded(store, table=REJECTS).toLocalIterator():
                print(
                    f"{reject.source_site}: {reject.source_listing_id or '-'} at {reject.stage}: {reject.reason}"
                )
        case "daily":
            return _report_summaries(run_daily(store, landing, run, sites))
        case "stream":
            return _report_summaries(run_streams(store, landing, run, *sites))
        case _ if options["command"] == "restore":
            requests_df = build_listing_requests(spark, target, options["listing_ids"])
            archive = Store(spark, options["archive"])
            return _report_restore_log(
                upkeep.restore_documents(store, archive, requests_df, run, sites)
            )
        case _:
            paths = {"store_path": store_path, "landing_path": landing_path}
            return _report_summaries(
                run_job(spark, target, run=run, known_sites=sites, **paths, **options)
            )
    return 0


def _report_restore_log(log_df: DataFrame) -> int:
    summary_expr = "concat('Restore summary: listing_id=', source_listing_id, ' found_in=', found_in) AS summary_line"
    return _report_summaries(
        log_df.selectExpr("source_site", summary_expr, "error AS reason"),
        failure="reason IS NOT NULL",
    )


def _report_summaries(
    summaries_df: DataFrame,
    failure: str = f"{requested.FAILED_CONDITION} OR outcome IN {ABORTED_STATES}",
) -> int:
    exit_status = 0
    report_df = summaries_df.selectExpr(
        "source_site", "summary_line", "reason", failure
    )
    for site, line, reason, failed in report_df.toLocalIterator():
        print(f"{site}: {line} ({reason})" if reason else f"{site}: {line}")
        exit_status = 1 if failed else exit_status
    return exit_status
