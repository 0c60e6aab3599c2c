"""Incrementally update discovered_listings as index pages arrive.

A page is buffered in early_pages until its request arrives, and in crawl_pages until all earlier pages
of that request have arrived. Its contribution to the crawl is then final, so it is applied exactly once.
listing_saves tracks each listing's latest save, so a late-arriving page does not overwrite newer data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.jobs import writes
from lotledger.jobs.run import Run
from lotledger.operators.keyed import (
    aggregate,
    join_group_aggregates,
    filter_to_batch_range,
)
from lotledger.operators.layout import union_all
from lotledger.plans import discovery
from lotledger.plans.index import PAGE_KEY
from lotledger.plans.requests import accepted
from lotledger.schemas import INDEX_PAGES, LISTING_KEY, REJECTS, RUN_REQUESTS, Table
from lotledger.sites import SITES, Site
from lotledger.sources.folder import TableFolder
from lotledger.sources.scratch import stage
from lotledger.sources.store import Store, Write
from lotledger.streaming.sink import Sink

_SAVE_FIELDS_DDL = "requested_at: timestamp, run_id: bigint, page: int, pos: int"
_ITEM_STRUCT = "struct(source_site, requested_at, pos, source_listing_id, title, auction_end_date, outcome)"

EARLY_PAGES = Table("early_pages", INDEX_PAGES.ddl, key=PAGE_KEY)
# Per-page statistics. Items are retained until the page is applied or becomes unreachable.
CRAWL_PAGES = Table(
    "crawl_pages",
    """run_id bigint, page int, state string, row_limit int, valid_at array<int>, stale_at int,
       items array<struct<source_site: string, requested_at: timestamp, pos: int, source_listing_id: string,
                          title: string, auction_end_date: date, outcome: string>>""",
    key=PAGE_KEY,
)
LISTING_SAVES = Table(
    "listing_saves",
    f"""source_site string, source_listing_id string, saves bigint, first_save struct<{_SAVE_FIELDS_DDL}>,
        last_save struct<{_SAVE_FIELDS_DDL}, title: string, auction_end_date: date>, is_new boolean""",
    key=LISTING_KEY,
)


def stream_discovery(
    sink: Sink, pages_df: DataFrame, landing: TableFolder, sites: Sequence[Site] = SITES
) -> StreamingQuery:
    """Start a query that processes the ``pages_df`` stream for the discover requests in ``landing``.

    A page that arrives before its request is processed in the first micro-batch after the request arrives.
    """
    store = sink.store

    def plan_writes(batch_df: DataFrame, run: Run) -> list[Write]:
        requests_df = landing.read(RUN_REQUESTS)
        early_pages_df = batch_df.join(
            requests_df, "run_id", "left_anti"
        ).dropDuplicates(PAGE_KEY)
        matched_early_df = store.read(EARLY_PAGES, matching=requests_df)
        items_df = discovery.requested_items(
            accepted(requests_df, "discover", sites),
            batch_df.unionByName(matched_early_df),
            sites,
        )
        incoming_df = stage(
            discovery.aggregate_page_stats(
                items_df, f"collect_list({_ITEM_STRUCT}) AS items"
            )
        )
        run_ids_df = stage(incoming_df.select("run_id").distinct())
        existing_df = filter_to_batch_range(
            store.read(CRAWL_PAGES, matching=run_ids_df), run_ids_df, "run_id"
        )
        all_pages_df = union_all(
            [
                existing_df,
                incoming_df.join(existing_df, PAGE_KEY, "left_anti").selectExpr(
                    "*", "true AS fresh"
                ),
            ]
        )
        pending_df = all_pages_df.filter("items IS NOT NULL")
        reached_df = discovery.reached_pages(all_pages_df.drop("items"))

        reached_items_df = stage(
            discovery.filter_reached_items(
                pending_df.selectExpr(*PAGE_KEY, "state", "inline(items)"), reached_df
            )
        )
        merged_df = stage(
            writes.merge_candidate_updates(
                store, _cumulative_saves(store, reached_items_df), sites, run
            )
        )
        return [
            writes.save_candidates(store, merged_df),
            Write(
                LISTING_SAVES,
                merged_df.withColumn("is_new", F.expr("coalesce(is_new, id IS NULL)")),
            ),
            Write(EARLY_PAGES, early_pages_df, deleted=matched_early_df),
            _page_state_write(all_pages_df, reached_df),
            run.record(
                REJECTS, "stream-discovery", discovery.build_rejects(reached_items_df)
            ),
        ]

    return sink.start("discovery", pages_df, plan_writes)


def _cumulative_saves(store: Store, reached_items_df: DataFrame) -> DataFrame:
    """Aggregate saves for each listing in ``reached_items_df``, including saves from earlier batches."""
    saves_df = discovery.saves_per_listing(reached_items_df)
    return aggregate(
        union_all([saves_df, store.read(LISTING_SAVES, matching=saves_df)]),
        LISTING_KEY,
        "sum(saves) AS saves",
        "min(first_save) AS first_save",
        "max(last_save) AS last_save",
        "any(is_new) AS is_new",
    )


def _page_state_write(all_pages_df: DataFrame, reached_df: DataFrame) -> Write:
    """Build an upsert that adds new pages and clears the items of pages applied in this batch or past their crawl's end."""
    flagged_df = all_pages_df.join(
        reached_df.withColumn("reached", F.lit(True)), PAGE_KEY, "left"
    )
    ended_runs_df = flagged_df.filter(
        "reached AND (last_pos IS NOT NULL OR state != 'ok')"
    ).selectExpr("run_id", "true AS ended")
    pending_df = join_group_aggregates(
        flagged_df.filter("items IS NOT NULL"), ended_runs_df, ["run_id"], "left"
    )
    changed_df = pending_df.filter("fresh OR reached OR ended")
    return Write(
        CRAWL_PAGES,
        changed_df.withColumn("items", F.expr("IF(reached OR ended, NULL, items)")),
    )
