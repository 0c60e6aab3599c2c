"""Jobs that load externally prepared records: staged listings and manual eligibility decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import strip
from lotledger.jobs import writes
from lotledger.jobs.run import Run
from lotledger.operators.keyed import latest_per_key
from lotledger.plans import conform
from lotledger.plans.models import with_model_normalized
from lotledger.schemas import (
    APPLIED_DECISIONS,
    CHECKED_CHANGES,
    LISTING_KEY,
    QUARANTINED_CHANGES,
    QUARANTINED_DECISIONS,
)
from lotledger.sites import SITES, Site
from lotledger.sources.scratch import scratch_space, stage
from lotledger.sources.store import Store, Write


def validate_changes(store: Store, changes: DataFrame) -> None:
    """Split staged listing records into checked_changes, cast to the listing types, and quarantined_changes."""
    with scratch_space(store.spark):
        checked_changes = stage(
            conform.with_violation(changes.dropDuplicates(["change_id"]))
        )
        store.commit(
            [
                Write(CHECKED_CHANGES, conform.valid_changes(checked_changes)),
                quarantine(checked_changes),
            ]
        )


def load_changes(
    store: Store,
    changes: DataFrame,
    rules: DataFrame,
    run: Run,
    sites: Sequence[Site] = SITES,
) -> None:
    """Upsert each listing's latest valid staged record into listings, and mark its document processed."""
    run = run.with_options(sites, rules, changes.select("change_id"))

    def build_writes() -> list[Write]:
        checked_changes = stage(conform.with_violation(changes))
        latest_changes = stage(
            with_model_normalized(conform.latest_valid_changes(checked_changes), rules)
        )
        return [
            writes.load_listings(store, latest_changes, run),
            *writes.mark_processed(store, sites, latest_changes),
            quarantine(checked_changes),
        ]

    run.commit_once(store, "load", build_writes)


def quarantine(checked_changes: DataFrame) -> Write:
    """Build the write that quarantines full invalid records with their violations, deduplicated by change_id."""
    return Write(
        QUARANTINED_CHANGES,
        checked_changes.filter("violation IS NOT NULL").dropDuplicates(["change_id"]),
    )


def apply_decisions(store: Store, decisions: DataFrame, run: Run) -> None:
    """Apply the latest eligibility decision to each existing candidate, overwriting any stored decision.

    A rejection without a reason is quarantined and does not supersede earlier decisions. The
    applied_decisions table tracks the decision in effect for each listing.
    """
    is_invalid = ~decisions["eligible"] & (F.coalesce(strip("reason"), F.lit("")) == "")
    run = run.with_options(decisions.select("decision_id"))

    def build_writes() -> list[Write]:
        latest_decisions = stage(
            latest_per_key(
                decisions.filter(~is_invalid),
                LISTING_KEY,
                ["decided_at", "decision_id"],
            )
        )
        return [
            writes.record_verdicts(
                store, latest_decisions.withColumn("ingested", F.lit(False)), run
            ),
            Write(APPLIED_DECISIONS, latest_decisions),
            Write(
                QUARANTINED_DECISIONS,
                decisions.filter(is_invalid).dropDuplicates(["decision_id"]),
            ),
        ]

    run.commit_once(store, "apply-decisions", build_writes)
