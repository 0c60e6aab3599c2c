"""Determine each listing's ingest outcome from its fetch attempts.

A batch's attempts are selected by timestamp and status alone, and only the selected response bodies are read
and parsed. If a body is missing or malformed, the listing falls back to its next attempts in priority order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import to_utc_date
from lotledger.operators.keyed import aggregate, latest_per_key
from lotledger.operators.layout import union_all
from lotledger.schemas import LISTING_KEY
from lotledger.sites import Site
from lotledger.sources.log_rows import with_documents, with_row_locations
from lotledger.sources.pruning import batch_predicate
from lotledger.sources.scratch import stage

# Attempts to read per listing in each pass until a document is found. None means all remaining attempts.
ATTEMPTS_PER_PASS = (1, 16, None)

_ATTEMPT_KEY = ["attempt_id", "source_listing_id"]


def build_attempt_history(logs: Mapping[Site, DataFrame]) -> DataFrame:
    """Return the distinct attempts in the sites' logs, without documents. document_bytes is null for failures."""
    return (
        union_all(site.attempts(log) for site, log in logs.items())
        .drop("document")
        .distinct()
    )


def latest_successes(attempts: DataFrame) -> DataFrame:
    """Return each listing's attempt count and latest successful attempt from :func:`build_attempt_history` output."""
    latest_sql = "max(struct(attempted_at, attempt_id, document_bytes)) FILTER (WHERE document_bytes IS NOT NULL)"
    listing_stats = aggregate(
        attempts, LISTING_KEY, "count(*) AS attempts", f"{latest_sql} AS newest"
    )
    return listing_stats.select(
        *LISTING_KEY,
        "attempts",
        "newest.attempt_id",
        "newest.attempted_at",
        "newest.document_bytes",
    )


def evaluate_attempts(site: Site, log: DataFrame) -> DataFrame:
    """Evaluate every successful attempt, returning attempt_id, source_listing_id, eligible and reason."""
    responses = (
        site.answers(log, "body")
        .withColumnRenamed("body", "document")
        .filter("document IS NOT NULL")
    )
    # Deduplicate last: evaluating a few duplicates is cheaper than shuffling every document.
    results = (
        site.judge(responses)
        .filter("document IS NOT NULL")
        .select(*_ATTEMPT_KEY, "reason")
        .distinct()
    )
    return results.selectExpr(*_ATTEMPT_KEY, "reason IS NULL AS eligible", "reason")


def judge_by_newest(site: Site, candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Evaluate each candidate (listing key and url) using its latest document in a Parquet-backed log.

    Returns staged rows with the key, url, outcome, attempt_id, reason and, for accepted candidates, the document.
    """
    candidates = _stage_candidates(site, candidates)
    attempts = stage(
        _candidate_attempts(site, candidates, log).selectExpr(
            "*", "struct(attempted_at, attempt_id) AS preference"
        )
    )
    return _resolve_outcomes(site, candidates, attempts, log).drop(
        "preference", "tries"
    )


def judge_day_by_day(site: Site, candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Replay daily runs, evaluating each candidate on the first day whose earliest attempt succeeded.

    Returns the columns of :func:`judge_by_newest`, plus ``decided_on`` and the number of ``failed_days`` before it.
    """
    candidates = _stage_candidates(site, candidates)
    day = to_utc_date("attempted_at").alias("day")
    earliest_sql = "min(struct(attempted_at, attempt_id, place)) AS try"
    daily_attempts = aggregate(
        _candidate_attempts(site, candidates, log), [*LISTING_KEY, day], earliest_sql
    )
    # Each listing now has at most one row per calendar day, which bounds the window partition size.
    priority_sql = (
        f"1 - row_number() OVER (PARTITION BY {', '.join(LISTING_KEY)} ORDER BY day)"
    )
    attempts = stage(
        daily_attempts.selectExpr(
            *LISTING_KEY,
            "try.*",
            f"struct({priority_sql} AS earliness, day) AS preference",
        )
    )
    return _resolve_outcomes(site, candidates, attempts, log).selectExpr(
        "* EXCEPT (preference, tries)",
        "preference.day AS decided_on",
        "coalesce(-preference.earliness, tries, 0) AS failed_days",
    )


def _stage_candidates(site: Site, candidates: DataFrame) -> DataFrame:
    return stage(
        candidates.withColumn(
            "url", F.coalesce(F.expr("nullif(url, '')"), site.listing_url())
        )
    )


def _candidate_attempts(site: Site, candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Return the candidates' attempts, with the body location in ``place`` unless the status rules out a document.

    Small batches push their ids down to the Parquet reader, and medium ones are broadcast to filter the scan. For
    large batches, the site predicate lets Spark use a Bloom filter, and the join can split a skewed listing key.
    """
    pruned_log = with_row_locations(log).filter(
        batch_predicate(candidates, {"source_listing_id": "source_listing_id"})
    )
    responses = site.answers(pruned_log, "place").drop("seq")
    return responses.join(site.own(candidates), "source_listing_id", "left_semi")


def _resolve_outcomes(
    site: Site, candidates: DataFrame, attempts: DataFrame, log: DataFrame
) -> DataFrame:
    """Evaluate each candidate's highest-``preference`` document, or mark it failed with its attempt count."""
    resolved_df = _find_first_documents(
        site,
        candidates,
        attempts.filter("place IS NOT NULL"),
        site.usable_responses(log),
    )
    attempt_counts = aggregate(attempts, LISTING_KEY, "count(*) AS tries")
    failed_df = candidates.join(resolved_df, LISTING_KEY, "left_anti").join(
        attempt_counts, LISTING_KEY, "left"
    )
    reason_sql = "IF(tries IS NULL, 'never fetched', 'fetch failed') AS reason"
    return union_all(
        [
            resolved_df,
            stage(failed_df.selectExpr("*", "'scrape_failed' AS outcome", reason_sql)),
        ]
    )


def _find_first_documents(
    site: Site, candidates: DataFrame, pending_df: DataFrame, log: DataFrame
) -> DataFrame:
    results = []
    for limit in ATTEMPTS_PER_PASS:
        selected_df = stage(
            _top_attempts(pending_df, limit).join(candidates, LISTING_KEY)
        )
        evaluated_df = site.judge(
            with_documents(site.own(selected_df), log, site.attempt_column)
        )
        evaluated_df = evaluated_df.filter("document IS NOT NULL").selectExpr(
            *LISTING_KEY,
            "url",
            "IF(reason IS NULL, 'accepted', 'rejected') AS outcome",
            "attempt_id",
            "reason",
            "IF(reason IS NULL, document, NULL) AS document",
            "preference",
        )
        results.append(
            stage(
                evaluated_df
                if limit == 1
                else latest_per_key(evaluated_df, LISTING_KEY, ["preference"])
            )
        )
        # Stage the few remaining attempts so that later passes do not repeat the joins over the full set.
        pending_df = stage(
            pending_df.join(results[-1], LISTING_KEY, "left_anti").join(
                selected_df, _ATTEMPT_KEY, "left_anti"
            )
        )
        if pending_df.isEmpty():
            break
    return union_all(results)


def _top_attempts(attempts: DataFrame, limit: int | None) -> DataFrame:
    """Return each listing's top ``limit`` attempts by ``preference``. Each task applies the limit before the shuffle."""
    if limit is None:
        return attempts
    rank = F.row_number().over(
        Window.partitionBy(*LISTING_KEY).orderBy(F.desc("preference"))
    )
    return attempts.withColumn("rank", rank).filter(f"rank <= {limit}").drop("rank")
