"""Select the target API response from the network traffic captured during a browser visit.

Only the first response matching the target URL is used, even if it is invalid and a later one is
valid. Responses are validated before aggregation, so only the columns needed downstream are
shuffled, never image or script bodies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import variant
from lotledger.functions.rules import Rule, first_failure_message
from lotledger.functions.urls import get_parameter_values, parse_query_parameters
from lotledger.operators.keyed import aggregate
from lotledger.operators.layout import evaluate_once

VISIT_KEY = ["visit_id", "source_listing_id"]


def listing_visits(log: DataFrame, api_url: str) -> DataFrame:
    """Return one row per listing visit: visited_at, plus the seq, status and state of the first listing response.

    payload and payload_bytes are populated only when the state is 'ok'.
    """
    responses = log.filter("source_listing_id IS NOT NULL").withColumn(
        "state", F.when(is_listing_response(api_url), _response_state())
    )
    extracted_df = _with_extracted_fields(
        responses, payload="body", payload_bytes="bigint(octet_length(body))"
    )
    first_response_aggs = _first_response_aggregates(
        ["status", "payload", "payload_bytes"]
    )
    return aggregate(
        extracted_df, VISIT_KEY, "min(captured_at) AS visited_at", *first_response_aggs
    )


def listing_responses(log: DataFrame, api_url: str, value_sql: str) -> DataFrame:
    """Return visited_at and seq as in :func:`listing_visits`, without parsing response bodies.

    The ``answer`` column holds ``value_sql`` evaluated on the first listing response.
    """
    response_columns = {
        name: F.when(is_listing_response(api_url), F.expr(expr))
        for name, expr in (("seq", "seq"), ("answer", value_sql))
    }
    responses = log.filter("source_listing_id IS NOT NULL").withColumns(
        response_columns
    )
    aggregations = [
        "min(captured_at) AS visited_at",
        "min(seq) AS seq",
        "min_by(answer, seq) AS answer",
    ]
    return aggregate(responses, VISIT_KEY, *aggregations)


def index_captures(log: DataFrame, api_url: str) -> DataFrame:
    """Summarize the completed-auctions response of each index visit, including its pagination signature."""
    parameters = F.when(F.col("url").startswith(api_url), parse_query_parameters("url"))
    is_closed_query = get_parameter_values("parameters", "status") == F.array(
        F.lit("closed")
    )
    auctions = variant.parse_json("body", "struct<auctions: array<struct<>>>")[
        "auctions"
    ]
    fields = {
        "request_timestamp": F.get(get_parameter_values("parameters", "timestamp"), 0),
        "signature": F.get(get_parameter_values("parameters", "signature"), 0),
        "auction_count": F.when(is_closed_query, F.array_size(auctions)),
    }
    state = _response_state(
        ("request_timestamp IS NULL OR signature IS NULL", "unsigned"),
        ("auction_count IS NULL", "no list"),
    )
    responses = (
        log.filter("source_listing_id IS NULL")
        .withColumn("parameters", parameters)
        .withColumns(fields)
        .withColumn("state", F.when(is_closed_query, state))
    )
    extracted_df = _with_extracted_fields(responses, **{name: name for name in fields})
    return aggregate(extracted_df, ["visit_id"], *_first_response_aggregates(fields))


def is_listing_response(api_url: str) -> Column:
    """Return whether the response URL starts with the visited listing's API URL."""
    return F.startswith("url", F.concat(F.lit(f"{api_url}/"), "source_listing_id"))


def _response_state(*extra_rules: Rule) -> Column:
    return first_failure_message(
        ("coalesce(status, 0) NOT BETWEEN 200 AND 299", "failed"),
        (~variant.is_json("body"), "invalid json"),
        *extra_rules,
        F.lit("ok"),
    )


def _with_extracted_fields(responses: DataFrame, **field_exprs: str) -> DataFrame:
    """Evaluate the SQL ``field_exprs`` for 'ok' responses, and null ``seq`` for non-target ones (null state)."""
    columns = {
        name: F.expr(f"IF(state = 'ok', {expr}, NULL)")
        for name, expr in field_exprs.items()
    }
    columns["seq"] = F.expr("IF(state IS NULL, NULL, seq)")
    return evaluate_once(responses.withColumns(columns), *columns)


def _first_response_aggregates(columns: Iterable[str]) -> list[str]:
    column_aggs = [f"min_by({column}, seq) AS {column}" for column in columns]
    return [
        "min(seq) AS seq",
        "coalesce(min_by(state, seq), 'not found') AS state",
        *column_aggs,
    ]
