"""Backfill jobs that update existing listings after a rule change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.jobs import transform
from lotledger.jobs.run import Run, count_per_site, with_summary
from lotledger.operators.keyed import assign_missing_ids, updated_rows
from lotledger.plans.conform import conform
from lotledger.plans.models import with_canonical_model
from lotledger.schemas import LISTING_KEY, LISTINGS, RUN_SUMMARIES
from lotledger.sites import SITES, Site
from lotledger.sources.scratch import stage
from lotledger.sources.store import Store, Write

REBUILD_JOB = "rebuild"


def rebuild_listings(
    source: Store,
    target: Store,
    rules_df: DataFrame,
    run: Run,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Overwrite the listings table in ``target`` by reprocessing the raw documents retained in ``source``.

    The table is replaced atomically. Listings whose documents have been purged are not rebuilt, so
    use a separate target unless dropping them is intended. Returns one summary per site.
    """
    run = run.with_options(sites, source.root, rules_df)

    def build_writes() -> list[Write]:
        documents_by_site = {
            site: site.kept_documents(source.read(site.raw_table)) for site in sites
        }
        conformed_df = stage(conform(documents_by_site, rules_df))
        insert_defaults = {
            "id": F.lit(None).cast("bigint"),
            "created_at": run.time,
            "updated_at": run.time,
        }
        listings_df = assign_missing_ids(
            conformed_df.filter("stage IS NULL").withColumns(insert_defaults),
            LISTING_KEY,
            0,
        )
        summary_df = with_summary(
            count_per_site(conformed_df, sites, transform.COUNTERS),
            "Rebuild",
            transform.COUNTERS,
        )
        return [
            Write(LISTINGS, listings_df, replace=True),
            transform.failures(conformed_df, run, REBUILD_JOB),
            run.record(RUN_SUMMARIES, REBUILD_JOB, summary_df),
        ]

    run.commit_once(target, REBUILD_JOB, build_writes)
    return run.recorded(target, REBUILD_JOB)


def normalize_models(store: Store, rules_df: DataFrame) -> DataFrame:
    """Recompute ``model_normalized`` for all listings, setting it to null where no rule matches.

    Only changed rows are written. Returns each listing's matched rule and whether the value changed.
    """
    matched_df = with_canonical_model(store.read(LISTINGS), rules_df)
    result_exprs = [
        "model AS model_normalized",
        "model IS DISTINCT FROM model_normalized AS changed",
    ]
    normalized_df = stage(
        matched_df.selectExpr(*LISTING_KEY, "id", "make_key", "rule_id", *result_exprs)
    )
    changes_df = normalized_df.filter("changed").select(
        *LISTING_KEY, "model_normalized"
    )
    store.commit(
        [
            Write(
                LISTINGS,
                updated_rows(
                    store.read(LISTINGS, matching=changes_df), changes_df, LISTING_KEY
                ),
            )
        ]
    )
    return normalized_df.drop(*LISTING_KEY)
