"""Streaming ingestion and eligibility evaluation of fetched documents.

Each listing retains the verdict on its latest document, and its latest accepted document: a later
rejection updates the verdict but deletes nothing. Both derive from a per-listing summary that each
batch is merged into, so results are independent of arrival order and a frequently fetched listing costs
no more than any other. The tables looked up on every batch contain no document bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.jobs import writes
from lotledger.jobs.run import Run
from lotledger.operators.keyed import aggregate, updated_rows
from lotledger.operators.layout import union_all
from lotledger.schemas import DISCOVERED_LISTINGS, LISTING_KEY, RAW_LISTING_JSON, Table
from lotledger.sites import SITE1, SITE2, HtmlSite, JsonSite, Site
from lotledger.sources.lookup import lookup_rows
from lotledger.sources.pruning import batch_predicate
from lotledger.sources.scratch import stage
from lotledger.sources.store import Store, Write
from lotledger.streaming import standings
from lotledger.streaming.sink import Sink

_ATTEMPT_KEY = [*LISTING_KEY, "attempt_id"]
_PAYLOAD_KEY = [*_ATTEMPT_KEY, "fingerprint"]
_ATTEMPT_ID_MAPPING = {"attempt_id": "attempt_id"}
_IS_OWN_DOCUMENT = "md5(raw_json) <=> own_fingerprint"

# One row per browser visit. ``eligible`` is null until it succeeds; ``seq`` identifies the response that was evaluated.
EVALUATED_ATTEMPTS = Table(
    "judged_attempts",
    """source_site string, source_listing_id string, attempt_id bigint, attempted_at timestamp, seq bigint,
       eligible boolean, reason string, fingerprint string""",
    key=_ATTEMPT_KEY,
)
# The ``earlier_`` columns hold the candidate's values from before the stream overwrote them.
LISTING_VERDICTS = Table(
    "listing_verdicts",
    f"""source_site string, source_listing_id string, {standings.SUMMARY_DDL},
        earlier_verdict struct<eligible: boolean, reason: string>, earlier_ingested_at timestamp""",
    key=LISTING_KEY,
    bucket_by="source_listing_id",
)
# Accepted payloads other than the retained ones, and documents from other jobs that the stream has overwritten.
# Both tables are read only when a late response in the batch changes which payload is retained.
FALLBACK_PAYLOADS = Table(
    "spare_payloads",
    "source_site string, source_listing_id string, attempt_id bigint, fingerprint string, document string",
)
DISPLACED_PAYLOADS = Table("displaced_payloads", RAW_LISTING_JSON.ddl, key=LISTING_KEY)


def stream_fetches(
    sink: Sink, fetch_log: DataFrame, site: HtmlSite = SITE1
) -> StreamingQuery:
    """Ingest every page in the ``fetch_log`` stream, whether or not its listing was discovered.

    Fetches are immutable, so only their ids are kept, in the streaming state, for deduplication.
    """
    store = sink.store

    def plan_writes(batch: DataFrame, run: Run) -> list[Write]:
        evaluated = stage(_evaluate_responses(site, batch))
        verdicts = stage(
            _compute_verdicts(
                store,
                _merge_summaries(store, evaluated.withColumn("counted", F.lit(False))),
            )
        )
        return [
            *_verdict_writes(store, verdicts, run),
            _build_document_write(store, site, evaluated, verdicts, run),
        ]

    fetched = site.answers(fetch_log, "body").filter("body IS NOT NULL")
    return sink.start(
        f"ingest-{site.name}", fetched.dropDuplicates(["attempt_id"]), plan_writes
    )


def stream_visits(
    sink: Sink, response_log: DataFrame, site: JsonSite = SITE2
) -> StreamingQuery:
    """Assemble browser visits from the ``response_log`` stream and ingest their payloads.

    A late response can supersede the one a visit was evaluated on, and even turn a success into a failure. The
    listing then falls back to its other visits, or else to its previous verdict and document.
    To allow this, superseded payloads are saved as fallbacks; the retained one is stored only in the raw table.
    """
    store = sink.store

    def plan_writes(batch: DataFrame, run: Run) -> list[Write]:
        evaluated = stage(_evaluate_responses(site, site.answers(batch, "body")))
        stored_visits = store.read(
            EVALUATED_ATTEMPTS,
            matching=evaluated,
            where=batch_predicate(evaluated, _ATTEMPT_ID_MAPPING),
        )
        combined = union_all(
            [
                evaluated.drop("document"),
                stored_visits.selectExpr("*", "eligible IS NOT NULL AS counted"),
            ]
        )
        agg_exprs = [
            f"min_by({name}, seq) AS {name}"
            for name in ("seq", "eligible", "reason", "fingerprint")
        ]
        agg_exprs += ["min(attempted_at) AS attempted_at", "any(counted) AS counted"]
        visits = stage(aggregate(combined, _ATTEMPT_KEY, *agg_exprs))
        verdicts = stage(
            _compute_verdicts(
                store,
                _rebuild_stale_summaries(
                    store, _merge_summaries(store, visits), visits
                ),
            )
        )

        accepted = evaluated.filter("document IS NOT NULL")
        fallbacks = accepted.join(
            visits.join(_retained_payload_keys(verdicts), _PAYLOAD_KEY, "left_anti"),
            _PAYLOAD_KEY,
            "left_semi",
        )
        payloads, resolved_verdicts = _with_fallback_payloads(store, accepted, verdicts)
        return [
            Write(EVALUATED_ATTEMPTS, visits),
            *_verdict_writes(store, verdicts, run),
            *_reversible_writes(
                store,
                _build_document_write(store, site, payloads, resolved_verdicts, run),
                fallbacks,
                resolved_verdicts,
            ),
        ]

    return sink.start(f"ingest-{site.name}", response_log, plan_writes)


def _evaluate_responses(site: Site, responses: DataFrame) -> DataFrame:
    return site.judge(responses.withColumnRenamed("body", "document")).selectExpr(
        *_ATTEMPT_KEY,
        "attempted_at",
        "seq",
        "IF(document IS NULL, NULL, reason IS NULL) AS eligible",
        "IF(document IS NULL, NULL, reason) AS reason",
        "md5(document) AS fingerprint",
        "IF(reason IS NULL, document, NULL) AS document",
    )


def _merge_summaries(store: Store, attempts: DataFrame) -> DataFrame:
    stored = store.locate(LISTING_VERDICTS, attempts.select(*LISTING_KEY).distinct())
    return stage(standings.merge_summaries(stored, attempts))


def _rebuild_stale_summaries(
    store: Store, summaries: DataFrame, visits: DataFrame
) -> DataFrame:
    """Rebuild the summaries flagged ``needs_history`` from their listings' full visit history."""
    stale = summaries.filter("needs_history")
    if stale.isEmpty():
        return summaries
    prior_visits = store.read(EVALUATED_ATTEMPTS, matching=stale).join(
        visits, _ATTEMPT_KEY, "left_anti"
    )
    history = union_all(
        [prior_visits, visits.join(stale, LISTING_KEY, "left_semi")]
    ).withColumn("counted", F.lit(False))
    return summaries.filter("NOT needs_history").unionByName(
        stage(standings.merge_summaries(stale.limit(0), stage(history)))
    )


def _compute_verdicts(store: Store, summaries: DataFrame) -> DataFrame:
    """Return the new LISTING_VERDICTS row for each listing in the staged ``summaries``, with change flags."""
    previous = store.locate(LISTING_VERDICTS, summaries).selectExpr(
        *LISTING_KEY, "struct(*) AS before"
    )
    candidates = store.locate(DISCOVERED_LISTINGS, summaries).selectExpr(
        *LISTING_KEY,
        "struct(eligible, eligibility_reason AS reason) AS stored",
        "ingested_at",
    )
    is_own_verdict = "before IS NOT NULL AND stored <=> struct(before.newest.eligible, before.newest.reason)"
    retained_changed = "NOT (kept.attempt_id <=> before.kept.attempt_id AND kept.fingerprint <=> before.kept.fingerprint)"
    joined = summaries.join(previous, LISTING_KEY, "left").join(
        candidates, LISTING_KEY, "left"
    )
    return joined.selectExpr(
        *summaries.columns,
        f"IF({is_own_verdict}, before.earlier_verdict, stored) AS earlier_verdict",
        "IF(before.kept IS NULL, ingested_at, before.earlier_ingested_at) AS earlier_ingested_at",
        "before.kept.attempt_id AS own_attempt_id",
        "before.kept.fingerprint AS own_fingerprint",
        "documents = 0 AND before IS NOT NULL AS withdrawn",
        f"{retained_changed} AND kept IS NOT NULL AS ingested",
        f"{retained_changed} AND kept IS NULL AS undone",
    )


def _verdict_writes(store: Store, verdicts: DataFrame, run: Run) -> list[Write]:
    changes = verdicts.filter("documents > 0 OR withdrawn").selectExpr(
        *LISTING_KEY,
        "IF(withdrawn, earlier_verdict.eligible, newest.eligible) AS eligible",
        "IF(withdrawn, earlier_verdict.reason, newest.reason) AS eligibility_reason",
        "ingested",
        "undone",
        "earlier_ingested_at",
    )
    candidates = updated_rows(
        store.locate(DISCOVERED_LISTINGS, changes), changes, LISTING_KEY
    )
    ingested_at = F.when(F.col("ingested"), run.time).otherwise(
        F.expr("IF(undone, earlier_ingested_at, ingested_at)")
    )
    return [
        Write(
            LISTING_VERDICTS,
            verdicts.filter("documents > 0"),
            deleted=verdicts.filter("withdrawn"),
        ),
        Write(DISCOVERED_LISTINGS, candidates.withColumn("ingested_at", ingested_at)),
    ]


def _retained_payload_keys(verdicts: DataFrame) -> DataFrame:
    return verdicts.select(*LISTING_KEY, "kept.attempt_id", "kept.fingerprint")


def _replacement_payload_keys(verdicts: DataFrame) -> DataFrame:
    """Return the keys of the payloads that will replace the currently retained ones."""
    return _retained_payload_keys(verdicts.filter("ingested"))


def _build_document_write(
    store: Store, site: Site, documents: DataFrame, verdicts: DataFrame, run: Run
) -> Write:
    retained = documents.join(
        _replacement_payload_keys(verdicts), _PAYLOAD_KEY, "left_semi"
    ).dropDuplicates(LISTING_KEY)
    return writes.keep_documents(
        store, site, retained.withColumn("url", site.listing_url()), run
    )


def _with_fallback_payloads(
    store: Store, accepted: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's payloads plus any required fallbacks, and the verdicts adjusted for unavailable ones.

    A retained payload that another job overwrote or deleted was never saved as a fallback. Falling back to it
    counts as ``undone``, which restores that job's document.
    """
    missing = stage(
        _replacement_payload_keys(verdicts).join(accepted, _PAYLOAD_KEY, "left_anti")
    )
    if missing.isEmpty():
        return accepted, verdicts
    fallbacks = stage(
        store.read(
            FALLBACK_PAYLOADS, where=batch_predicate(missing, _ATTEMPT_ID_MAPPING)
        ).join(missing, _PAYLOAD_KEY, "left_semi")
    )
    unavailable = missing.join(fallbacks, _PAYLOAD_KEY, "left_anti").selectExpr(
        *LISTING_KEY, "true AS gone"
    )
    flag_updates = {
        "ingested": F.expr("ingested AND gone IS NULL"),
        "undone": F.expr("undone OR gone IS NOT NULL"),
    }
    return union_all([accepted, fallbacks]), stage(
        verdicts.join(unavailable, LISTING_KEY, "left").withColumns(flag_updates)
    )


def _stored(store: Store, table: Table, verdicts: DataFrame) -> DataFrame:
    """Look up these listings' stored documents, with the attempt id and fingerprint the stream last wrote."""
    last_written = verdicts.select(*LISTING_KEY, "own_attempt_id", "own_fingerprint")
    return lookup_rows(store, table, last_written).join(last_written, LISTING_KEY)


def _reversible_writes(
    store: Store, document_write: Write, fallbacks: DataFrame, verdicts: DataFrame
) -> list[Write]:
    """Back up ``fallbacks`` and the rows ``document_write`` overwrites; restore other jobs' documents on rollback.

    A document that another job has written since the stream's last write is never rolled back. Stored documents
    are read only when the batch replaces or rolls back one.
    """
    replaced = stage(_stored(store, document_write.table, verdicts.filter("ingested")))
    displaced = replaced.filter(f"NOT ({_IS_OWN_DOCUMENT})")
    superseded = replaced.filter(_IS_OWN_DOCUMENT).selectExpr(
        *LISTING_KEY,
        "own_attempt_id AS attempt_id",
        "own_fingerprint AS fingerprint",
        "raw_json AS document",
    )
    fallback_write = Write(FALLBACK_PAYLOADS, union_all([fallbacks, superseded]))
    rollback_candidates = verdicts.filter("undone")
    if rollback_candidates.isEmpty():
        return [document_write, fallback_write, Write(DISPLACED_PAYLOADS, displaced)]
    rollback_keys = stage(
        _stored(store, document_write.table, rollback_candidates)
        .filter(_IS_OWN_DOCUMENT)
        .select(*LISTING_KEY)
    )
    restored = store.read(DISPLACED_PAYLOADS, matching=rollback_keys)
    return [
        Write(
            document_write.table,
            union_all([document_write.rows, restored]),
            deleted=rollback_keys.join(restored, LISTING_KEY, "left_anti"),
        ),
        fallback_write,
        Write(DISPLACED_PAYLOADS, displaced, deleted=rollback_candidates),
    ]
