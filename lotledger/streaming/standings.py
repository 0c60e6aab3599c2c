"""Per-listing attempt summaries, updated incrementally without reading earlier batches.

A summary counts the ``documents`` and tracks the top attempt of two rankings: ``newest``, the latest with a document,
and ``kept``, the latest accepted. A batch may revise an attempt by backdating it or turning it into a failure, so each
ranking also has a ``_rival`` column, an upper bound on all its other attempts. The listing's history has to be read
only if no known attempt reaches that bound any more, which leaves the top attempt undetermined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotledger.operators.keyed import aggregate
from lotledger.schemas import LISTING_KEY
from lotledger.sources.scratch import stage

_ATTEMPT_STRUCT = "struct(attempted_at, attempt_id, eligible, reason, fingerprint)"
_ATTEMPT_TYPE = "struct<attempted_at timestamp, attempt_id bigint, eligible boolean, reason string, fingerprint string>"
# Predicate selecting the attempts included in each ranking.
_RANKING_FILTERS = {"newest": "eligible IS NOT NULL", "kept": "eligible"}

SUMMARY_DDL = ", ".join(
    [
        "documents bigint",
        *[
            f"{ranking}{suffix} {_ATTEMPT_TYPE}"
            for ranking in _RANKING_FILTERS
            for suffix in ("", "_rival")
        ],
    ]
)


def merge_summaries(summaries: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the updated summary of each listing in the staged ``attempts``, with a ``needs_history`` flag.

    Expects one row per attempt, in its current state. ``counted`` marks those already counted as documents in ``summaries``.
    """
    latest_exprs = [
        f"max({_ATTEMPT_STRUCT}) FILTER (WHERE {predicate}) AS {ranking}"
        for ranking, predicate in _RANKING_FILTERS.items()
    ]
    batch = aggregate(
        attempts,
        LISTING_KEY,
        "count(eligible) - count_if(counted) AS gained",
        *latest_exprs,
    )
    batch = stage(
        batch.join(
            summaries.selectExpr(*LISTING_KEY, "struct(*) AS before"),
            LISTING_KEY,
            "left",
        )
    )

    agg_exprs = []
    merge_exprs = []
    stale_conditions = []
    for ranking, predicate in _RANKING_FILTERS.items():
        agg_exprs += [
            f"max({_ATTEMPT_STRUCT}) FILTER (WHERE {predicate} AND attempt_id != {ranking}.attempt_id) AS {ranking}_second",
            f"any(attempt_id <=> before.{ranking}.attempt_id) AS {ranking}_revised",
        ]
        previous_latest = f"IF({ranking}_revised, NULL, before.{ranking})"
        upper_bound = f"before.{ranking}_rival"
        latest = f"greatest({previous_latest}, {ranking})"
        superseded = f"nullif(least({previous_latest}, {ranking}), {latest})"
        merge_exprs += [
            f"{latest} AS {ranking}",
            f"greatest({upper_bound}, {ranking}_second, {superseded}) AS {ranking}_rival",
        ]
        stale_conditions.append(
            f"greatest({latest}, {upper_bound}) IS DISTINCT FROM {latest}"
        )

    joined = batch.join(
        aggregate(attempts.join(batch, LISTING_KEY), LISTING_KEY, *agg_exprs),
        LISTING_KEY,
    )
    document_count = "nvl(before.documents, 0) + gained AS documents"
    return joined.selectExpr(
        *LISTING_KEY,
        document_count,
        *merge_exprs,
        f"{' OR '.join(stale_conditions)} AS needs_history",
    )
