"""Test that ingest reads and parses response bodies only for selected attempts. All data is synthetic."""

from __future__ import annotations

import re

import pytest

from lotledger.plans import attempts
from lotledger.sites import SITE1, SITE2, SITES
from lotledger.sources import pruning
from lotledger.sources.folder import TableFolder
from lotledger.sources.scratch import stage
from tests.helpers import make_df, june, collect_tuples, write_table
from tests.samples import fetch, page, payload, make_response
from tests.scans import (
    filter_operators,
    get_executed_operators,
    get_scan_metrics,
    corrupt_row_groups,
)

pytestmark = pytest.mark.usefixtures("interpreted")

parametrize_site = pytest.mark.parametrize("site", SITES, ids=lambda site: site.name)
parametrize_judge = pytest.mark.parametrize(
    "judge", [attempts.judge_by_newest, attempts.judge_day_by_day]
)


@pytest.fixture
def staged(monkeypatch) -> list:
    """Capture every query staged while evaluating attempts."""
    queries = []
    monkeypatch.setattr(attempts, "stage", lambda df: queries.append(df) or stage(df))
    return queries


def attempt(site, attempt_id, lot, timestamp, valid_body=True, status=200):
    """Build an attempt log row. An invalid body is missing or truncated, even if the HTTP status is successful."""
    if site is SITE1:
        return fetch(
            attempt_id,
            f"1994-{lot}",
            page() if valid_body else None,
            fetched_at=timestamp,
            status=status,
        )
    return make_response(
        attempt_id,
        3,
        f"1994-{lot}",
        payload() if valid_body else '{"cut',
        captured_at=timestamp,
        status=status,
    )


def candidates(spark, site, lots):
    rows = [(site.name, f"1994-{lot}", "") for lot in lots]
    return make_df(
        spark, "source_site string, source_listing_id string, url string", rows
    )


def build_daily_log(spark, site, folder, days=8, num_lots=50):
    for day in range(1, days + 1):
        rows = [
            attempt(site, lot * 100 + day, lot, june(day)) for lot in range(num_lots)
        ]
        write_table(folder, site.log_table, rows, f"day-{day}")
    return TableFolder(spark, folder).read(site.log_table)


@parametrize_site
@parametrize_judge
def test_small_batch_reads_bodies_only_from_file_with_selected_attempts(
    spark, tmp_path, staged, site, judge
):
    log_df = build_daily_log(spark, site, tmp_path)
    day = 8 if judge is attempts.judge_by_newest else 1
    assert (
        corrupt_row_groups(
            tmp_path,
            "body",
            unless=lambda row_group: row_group[site.attempt_column][0].as_py() == day,
        )
        == 7
    )
    outcomes_df = judge(site, candidates(spark, site, range(10)), log_df)
    assert set(collect_tuples(outcomes_df, "attempt_id", "outcome")) == {
        (lot * 100 + day, "accepted") for lot in range(10)
    }
    assert sum(get_scan_metrics(query, "body")["files"] for query in staged) == 1


@parametrize_site
@pytest.mark.parametrize("listed_values", [1, 2000])
def test_missing_or_malformed_bodies_fall_back_to_older_attempts(
    spark, tmp_path, monkeypatch, site, listed_values
):
    monkeypatch.setattr(pruning, "MAX_VALUES", listed_values)
    attempt_histories = {
        0: "gg",
        1: "ggb",
        2: "gg" + "b" * 17,
        3: "ggb" + "sb" * 20,
        4: "b" * 30,
        5: "ss",
        6: "g" + "b" * 16,
    }
    rows = [
        attempt(
            site,
            lot * 100 + index,
            lot,
            june(1, 0, index),
            code != "b",
            500 if code == "s" else 200,
        )
        for lot, history in attempt_histories.items()
        for index, code in enumerate(history)
    ]
    folder = tmp_path / "landed 100%"
    for part in range(3):
        write_table(folder, site.log_table, rows[part::3] + rows[::7], f"part {part}")
    log_df = TableFolder(spark, folder).read(site.log_table)
    outcomes_df = attempts.judge_by_newest(
        site, candidates(spark, site, range(8)), log_df
    )
    assert [
        row[1:]
        for row in collect_tuples(
            outcomes_df, "source_listing_id", "attempt_id", "reason"
        )
    ] == [
        *[(attempt_id, None) for attempt_id in (1, 101, 201, 301)],
        *[(None, "fetch failed")] * 2,
        (600, None),
        (None, "never fetched"),
    ]


def test_parses_only_selected_payloads_once_each(spark, tmp_path, staged):
    attempts.judge_by_newest(
        SITE2,
        candidates(spark, SITE2, range(10)),
        build_daily_log(spark, SITE2, tmp_path),
    )
    parse_nodes = [
        node
        for query in staged
        for node in get_executed_operators(query)
        if "parseJson(" in node.simpleString(1000)
    ]
    assert [node.simpleString(1000).count("parseJson(") for node in parse_nodes] == [1]
    (query,) = [query for query in staged if "document" in query.columns]
    assert {
        node.longMetric("numOutputRows").value()
        for node in filter_operators(get_executed_operators(query), "Generate", "whole")
    } == {10}


@parametrize_site
def test_large_batch_prunes_log_with_bloom_filters(
    spark, tmp_path, staged, set_conf, monkeypatch, site
):
    monkeypatch.setattr(pruning, "MAX_VALUES", 1)
    bloom_filter_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": 0
    }
    set_conf(bloom_filter_conf | {"spark.sql.autoBroadcastJoinThreshold": -1})
    attempts.judge_by_newest(
        site,
        candidates(spark, site, range(0, 50, 5)),
        build_daily_log(spark, site, tmp_path),
    )

    def get_shuffle_counts(query, column):
        exchanges = filter_operators(get_executed_operators(query), "Exchange", column)
        return {node.longMetric("shuffleRecordsWritten").value() for node in exchanges}

    _, attempts_df, _, documents_df, *_ = staged
    assert (
        max(get_shuffle_counts(attempts_df, "source_listing_id")),
        get_shuffle_counts(documents_df, "document"),
    ) == (10 * 8, {10})


@parametrize_site
@parametrize_judge
def test_limits_attempts_map_side_and_shuffles_documents_by_attempt_id(
    spark, tmp_path, staged, set_conf, site, judge
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    judge(
        site,
        candidates(spark, site, range(10)),
        build_daily_log(spark, site, tmp_path, days=2),
    )
    operators = [node for query in staged for node in get_executed_operators(query)]
    plan_lines = [node.simpleString(1000) for node in operators]
    assert any(
        re.search(r"WindowGroupLimit .* 1, Partial", line) for line in plan_lines
    )
    assert not any(
        re.search(r"(min|max)_by\((struct\()?(body|document)#", line)
        for line in plan_lines
    )
    exchanges = filter_operators(operators, "Exchange", "document") + filter_operators(
        operators, "Exchange", "body"
    )
    assert len(exchanges) == 1 and "attempt_id" in exchanges[0].simpleString(1000)


def test_non_document_responses_are_not_shuffled(spark, tmp_path, staged, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    script_responses = [
        make_response(1, seq, "1994-0", "x = 1", url="https://site2.example/app.js")
        for seq in range(4, 50)
    ]
    write_table(
        tmp_path, SITE2.log_table, [attempt(SITE2, 1, 0, june(1)), *script_responses]
    )
    attempts.judge_by_newest(
        SITE2,
        candidates(spark, SITE2, [0]),
        TableFolder(spark, tmp_path).read(SITE2.log_table),
    )
    (exchange,) = [
        node
        for query in staged
        for node in filter_operators(
            get_executed_operators(query), "Exchange", "document"
        )
    ]
    assert exchange.longMetric("shuffleRecordsWritten").value() == 1
