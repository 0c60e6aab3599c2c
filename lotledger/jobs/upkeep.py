"""Store maintenance jobs: archive and restore documents, retract rejected listings, and repair inconsistent rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.jobs.run import Run, with_summary
from lotledger.operators.keyed import aggregate
from lotledger.operators.layout import union_all
from lotledger.reports.health import FINDINGS, listing_states
from lotledger.schemas import (
    DISCOVERED_LISTINGS,
    LISTING_KEY,
    LISTINGS,
    RAW_TABLES,
    REPAIR_LOG,
    RESTORE_LOG,
    RUN_SUMMARIES,
    STORED_TABLES,
    Table,
)
from lotledger.sites import SITES, Site
from lotledger.sources.lookup import stage_row_locations, lookup_rows
from lotledger.sources.pruning import FILE_COLUMN
from lotledger.sources.scratch import stage
from lotledger.sources.store import Store, Write

RETENTION = timedelta(days=30)
RETRACT_COUNTERS = ("listings", "documents")


def _define_holding_table(table: Table, prefix: str, *extra_columns: str) -> Table:
    """Define a table for rows removed from ``table``. A re-added listing gets a new id and may be removed again."""
    ddl = ", ".join([table.ddl, *extra_columns])
    return replace(
        table,
        name=f"{prefix}_{table.name}",
        ddl=ddl,
        key=[*LISTING_KEY, "id"],
        mark=None,
    )


ARCHIVE_TABLES = {
    table: _define_holding_table(table, "archived") for table in RAW_TABLES
}
RETRACTED_TABLES = {
    table: _define_holding_table(table, "retracted", "reason string")
    for table in (*RAW_TABLES, LISTINGS)
}


def archive_documents(
    store: Store, archive: Store, run: Run, retention: timedelta = RETENTION
) -> None:
    """Move processed documents to ``archive`` if they are older than ``retention`` and their listing is loaded.

    Documents are committed to the archive before being deleted from ``store``. An interruption in between
    leaves them in both, and the next run upserts them under the same keys and completes the move.
    """
    if archive.root == store.root:
        raise ValueError("the archive needs a folder of its own")

    def archive_and_build_deletes() -> list[Write]:
        archive_writes, delete_writes = [], []
        for table, archive_table in ARCHIVE_TABLES.items():
            expired = store.locate(table).filter(
                F.col("processed") & (F.col("created_at") < run.as_of - retention)
            )
            to_archive = stage_row_locations(
                table, expired.join(store.read(LISTINGS), LISTING_KEY, "left_semi")
            )
            if not to_archive.isEmpty():
                store.reserve_ids(table)
                archive_writes.append(
                    Write(archive_table, lookup_rows(store, table, to_archive))
                )
                delete_writes.append(Write(table, expired.limit(0), deleted=to_archive))
        if archive_writes:
            archive.refresh()
            archive.commit(archive_writes)
        return delete_writes

    run.with_options(archive.root, retention).commit_once(
        store, "archive", archive_and_build_deletes
    )


def restore_documents(
    store: Store,
    archive: Store,
    listings: DataFrame,
    run: Run,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Restore documents from ``archive`` for the ``listings`` that have none in ``store``.

    The latest archived row is restored unchanged, so it stays processed. The archive retains its copy, which is
    overwritten if the row is archived again. Returns one row per listing, with ``found_in`` set to
    'store', 'archive' or 'nowhere' (with an ``error``).
    """
    run = run.with_options(sites, archive.root, listings.select(*LISTING_KEY))

    def build_writes() -> list[Write]:
        archive.refresh()
        requested_keys = stage(listings.select(*LISTING_KEY).distinct())
        locations_by_site = {
            site: stage(
                _locate_documents(store, archive, site, site.own(requested_keys))
            )
            for site in sites
        }
        restore_writes = [
            Write(
                site.raw_table,
                lookup_rows(
                    archive,
                    ARCHIVE_TABLES[site.raw_table],
                    locations.filter("found_in = 'archive'"),
                ),
            )
            for site, locations in locations_by_site.items()
        ]
        return [
            *restore_writes,
            run.record(RESTORE_LOG, "restore", union_all(locations_by_site.values())),
        ]

    run.commit_once(store, "restore", build_writes)
    return run.recorded(store, "restore", table=RESTORE_LOG)


def _locate_documents(
    store: Store, archive: Store, site: Site, requested_keys: DataFrame
) -> DataFrame:
    """Locate each listing's document and its latest archived version, without reading document bodies."""
    stored_keys = store.locate(site.raw_table, requested_keys).selectExpr(
        *LISTING_KEY, "true AS in_store"
    )
    archived = archive.locate(ARCHIVE_TABLES[site.raw_table], requested_keys)
    latest_archived = aggregate(
        archived, LISTING_KEY, f"max(struct(created_at, id, {FILE_COLUMN})) AS newest"
    )
    return (
        requested_keys.join(stored_keys, LISTING_KEY, "left")
        .join(latest_archived, LISTING_KEY, "left")
        .selectExpr(
            *LISTING_KEY,
            "newest.*",
            "CASE WHEN in_store THEN 'store' WHEN newest IS NOT NULL THEN 'archive' ELSE 'nowhere' END AS found_in",
            f"IF(in_store OR newest IS NOT NULL, NULL, {site.missing_document}) AS error",
        )
    )


def retract_rejected(store: Store, run: Run) -> DataFrame:
    """Move each rejected candidate's listing and documents to RETRACTED_TABLES, with the rejection reason.

    This excludes the listing from reports and future transforms. The candidate row is retained. The move is atomic,
    so an interruption cannot lose or duplicate rows. Returns a summary for each site with retracted rows.
    """

    def build_writes() -> list[Write]:
        rejected = store.read(DISCOVERED_LISTINGS, where="eligible = false")
        rejected = stage(
            rejected.selectExpr(*LISTING_KEY, "eligibility_reason AS reason")
        )
        retract_writes, retracted_dfs = [], []
        for table, retracted_table in RETRACTED_TABLES.items():
            to_retract = stage_row_locations(table, store.locate(table, rejected))
            retracted_dfs.append(
                to_retract.withColumn("is_listing", F.lit(table is LISTINGS))
            )
            if not to_retract.isEmpty():
                store.reserve_ids(table)
                rows = lookup_rows(store, table, to_retract)
                retract_writes.append(
                    Write(retracted_table, rows.join(rejected, LISTING_KEY, "left"))
                )
                retract_writes.append(Write(table, rows.limit(0), deleted=to_retract))
        count_exprs = [
            "count_if(is_listing) AS listings",
            "count_if(NOT is_listing) AS documents",
        ]
        summary = with_summary(
            aggregate(union_all(retracted_dfs), ["source_site"], *count_exprs),
            "Retract",
            RETRACT_COUNTERS,
        )
        return [*retract_writes, run.record(RUN_SUMMARIES, "retract", summary)]

    run.commit_once(store, "retract", build_writes)
    return run.recorded(store, "retract")


def repair(store: Store, run: Run) -> DataFrame:
    """Requeue candidates that were accepted but never ingested, and documents processed but never loaded.

    Candidates are reset to undecided, and documents to unprocessed unless their candidate was rejected.
    Ids and timestamps are preserved, so rows regain their original queue position. Returns the repair log.
    """
    requeue_conditions = {
        "ingest": FINDINGS["accepted_not_ingested"],
        "transform": f"{FINDINGS['processed_not_loaded']} AND eligible IS NOT FALSE",
    }
    resets = {
        DISCOVERED_LISTINGS: (
            "ingest",
            {"eligible": F.lit(None), "eligibility_reason": F.lit(None)},
        ),
        **{table: ("transform", {"processed": F.lit(False)}) for table in RAW_TABLES},
    }

    def build_writes() -> list[Write]:
        states = listing_states(*[store.read(table) for table in STORED_TABLES])
        inconsistent = stage(states.filter(" OR ".join(requeue_conditions.values())))
        repair_writes = []
        for table, (queue, reset_values) in resets.items():
            rows = lookup_rows(
                store,
                table,
                inconsistent.filter(requeue_conditions[queue]).select(*LISTING_KEY),
            )
            repair_writes.append(
                Write(
                    table, rows.filter(table.mark or "true").withColumns(reset_values)
                )
            )
        log_dfs = [
            write.rows.selectExpr(
                f"'{write.table.name}' AS table_name", "id", *LISTING_KEY
            )
            for write in repair_writes
        ]
        return [*repair_writes, run.record(REPAIR_LOG, "repair", union_all(log_dfs))]

    run.commit_once(store, "repair", build_writes)
    return run.recorded(store, "repair", table=REPAIR_LOG)
