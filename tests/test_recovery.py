"""Test failed crawl detection, recovery by later crawls, and retry requests."""

from __future__ import annotations

import random
from datetime import date
from itertools import count

import pytest

from lotledger import cli
from lotledger.jobs.recovery import retry_failed_discovers
from lotledger.jobs.run import Run
from lotledger.operators.thresholds import find_next_at_most
from lotledger.plans.requests import accepted
from lotledger.queries import discovery
from lotledger.schemas import (
    DISCOVERED_LISTINGS,
    INDEX_PAGES,
    RETRY_REQUESTS,
    RUN_REQUESTS,
)
from lotledger.sources.folder import TableFolder
from tests.helpers import assert_rows_equal, make_df, june, collect_tuples, write_table
from tests.row_model import crawl
from tests.samples import make_index_page, item, request

pytestmark = pytest.mark.usefixtures("interpreted")


def test_find_next_at_most_matches_linear_scan(spark, either_size):
    rng = random.Random(0)
    values = [-(2**31), -1, 0, 2**31 - 1, *range(20_000, 20_040)]
    rows = [
        (rng.choice("aab"), rng.randrange(-9, 9), n - 99, rng.choice(values))
        for n in range(300)
    ]
    probes, candidates = rows[::2], sorted(rows[1::2])
    input_dfs = [
        make_df(spark, "site string, at bigint, id bigint, value int", subset)
        for subset in (probes, candidates)
    ]
    actual = dict(
        collect_tuples(
            find_next_at_most(*input_dfs, ["site"], ["at", "id"], "value"),
            "id",
            "next.id AS next",
        )
    )
    assert actual == {
        row[2]: next(
            (
                candidate[2]
                for candidate in candidates
                if candidate[0] == row[0] and candidate > row and candidate[3] <= row[3]
            ),
            None,
        )
        for row in probes
    }


def test_retry_failed_discovers_matches_reference_model(spark, data_dir):
    pages = crawl.index_pages(data_dir)
    valid_pages = {
        (page["run_id"], page["source_site"], page["page"])
        for page in pages
        if page["state"] == "ok"
    }
    runs = [
        run_request | {"stop_reason": stop_reason}
        for run_request, _, stop_reason in crawl.replay_discovery_requests(data_dir)
    ]
    for index, run in enumerate(runs):
        run |= dict.fromkeys(["bad_page", "made_up_by", "retry_cutoff"])
        run["failed"] = run["stop_reason"] in ("failed", "invalid", "missing")
        if run["failed"]:
            run["bad_page"] = next(
                page
                for page in count(1)
                if (run["run_id"], run["source_site"], page) not in valid_pages
            )
            completed_runs = (
                other
                for other in runs[index:]
                if other["stop_reason"] in ("cutoff", "empty")
            )
            same_site_runs = (
                other
                for other in completed_runs
                if other["source_site"] == run["source_site"]
            )
            run["made_up_by"] = next(
                (
                    other["run_id"]
                    for other in same_site_runs
                    if other["cutoff"] <= run["cutoff"]
                ),
                None,
            )
    unrecovered_runs = [
        run for run in runs if run["failed"] and run["made_up_by"] is None
    ]
    for run in unrecovered_runs:
        run["retry_cutoff"] = min(
            other["cutoff"]
            for other in unrecovered_runs
            if other["source_site"] == run["source_site"]
        )
    assert_rows_equal(discovery.retry_failed_discovers(spark, data_dir), runs)


def test_retry_is_requested_again_only_after_previous_retry_fails(
    spark, store, tmp_path, capsys
):
    def write_crawl(run_id, cutoff_day, *pages, **options):
        """Write the request and index pages for a synthetic crawl with a cutoff on the given day in June."""
        run_request = request(
            run_id,
            "site1",
            "discover",
            scrape_date=date(2026, 6, cutoff_day),
            **options,
        )
        write_table(tmp_path, RUN_REQUESTS, [run_request], f"run-{run_id}")
        write_table(
            tmp_path,
            INDEX_PAGES,
            [make_index_page(run_id, *page) for page in enumerate(pages, 1)],
            f"run-{run_id}",
        )

    def read_retry_requests():
        store.refresh()
        return collect_tuples(
            accepted(store.read(RETRY_REQUESTS), "discover"),
            "run_id",
            "day(cutoff)",
            "row_limit",
        )

    write_crawl(1, 2, [item("a")], "{")
    write_crawl(2, 5)
    write_crawl(3, 1, [item("a")], max_candidates=1)
    write_crawl(4, 5, [item("a")], [])
    write_crawl(5, 9, [item("a")], [item("b")], None)
    report_df = retry_failed_discovers(
        store, TableFolder(spark, tmp_path), Run(june(21))
    )
    assert collect_tuples(
        report_df,
        "request_id",
        "stop_reason",
        "bad_page",
        "made_up_by",
        "day(retry_cutoff)",
    ) == [
        (1, "invalid", 2, None, 2),
        (2, "missing", 1, 4, None),
        (3, "limit", None, None, None),
        (4, "empty", None, None, None),
        (5, "failed", 3, None, 2),
    ]
    assert (
        cli.main(["--store", store.root, "--landing", str(tmp_path), "retry-discovers"])
        == 0
    )
    assert capsys.readouterr().out.endswith(
        "site1: Retry summary: failed=2 scrape_date=2026-06-02\n"
    )
    assert read_retry_requests() == [(6, 2, None)] and not store.has(
        DISCOVERED_LISTINGS
    )

    for run_id, page in ((6, "{"), (7, [])):
        write_crawl(run_id, 2, page)
        report_df = retry_failed_discovers(store, TableFolder(spark, tmp_path), Run())
        assert read_retry_requests() == [(6, 2, None), (7, 2, None)]
    assert report_df.dropna(subset="retry_cutoff").isEmpty()


def test_first_page_failure_exits_nonzero_and_logs_reject(store, tmp_path, capsys):
    write_table(tmp_path, RUN_REQUESTS, [request(1, "site1", "discover")])
    write_table(tmp_path, INDEX_PAGES, [make_index_page(1, 1, [item("a")], status=503)])
    common_args = [
        "--store",
        store.root,
        "--landing",
        str(tmp_path),
        "--run-id",
        "morning",
    ]
    assert cli.main([*common_args, "--as-of", str(june(20)), "site1", "discover"]) == 1
    assert "(request 1 broke off at failed page 1)" in capsys.readouterr().out
    assert cli.main([*common_args, "rejects"]) == 0
    assert capsys.readouterr().out.endswith(
        "site1: - at discover: failed page: request 1 page 1\n"
    )
