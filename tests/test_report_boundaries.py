"""Boundary tests for reports, using small synthetic inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest

from lotledger.queries import analytics, ingest, loading, operations, runs
from lotledger.schemas import ELIGIBILITY_DECISIONS, MODEL_MAPPINGS, STORED_TABLES
from tests.helpers import june, collect_tuples, write_table
from tests.samples import make_stored_row

pytestmark = pytest.mark.usefixtures("interpreted")

JUNE_1 = date(2026, 6, 1)
MAY_31 = date(2026, 5, 31)


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that builds its input tables from overrides of a default row, with IDs starting at 0."""

    def run_query(query, rules=((1, "Varnholt", "W2", "W2"),), decisions=(), **tables):
        for table in STORED_TABLES:
            rows = enumerate(tables.get(table.name, []))
            write_table(
                tmp_path,
                table,
                [
                    make_stored_row(row_id, "site1", str(row_id)) | row
                    for row_id, row in rows
                ],
            )
        write_table(tmp_path, MODEL_MAPPINGS, rules)
        write_table(tmp_path, ELIGIBILITY_DECISIONS, decisions)
        return query(spark, str(tmp_path))

    return run_query


def sale(price, days_ago=0, **columns):
    return {
        "sale_price": price,
        "auction_end_date": JUNE_1 - timedelta(days_ago),
    } | columns


def test_comparables_are_limited_to_prior_365_days_and_two_model_years(report):
    date_cases = [sale(600), sale(1), sale(100, 1), sale(300, 365), sale(2, 366)]
    other_cases = [
        sale(500, 9, year=1996),
        sale(3, 9, year=1997),
        sale(4, 9, sold=False),
        sale(0, 9),
    ]
    assert collect_tuples(
        report(analytics.comparable_sales, listings=date_cases + other_cases), "*"
    )[0] == (0, 3, 300.0, 100, 500, 2.0)


def test_prices_at_threshold_are_not_outliers(report):
    result = report(
        analytics.price_outliers, listings=map(sale, [99, 100, 400, 1600, 1601])
    )
    assert collect_tuples(result, "id", "median_price", "direction") == [
        (0, 400.0, "low"),
        (4, 400.0, "high"),
    ]
    assert report(
        analytics.price_outliers, listings=map(sale, [0, 400, 400, 400])
    ).isEmpty()


def test_quartiles_are_interpolated_over_sales_only(report):
    result = report(
        analytics.model_price_summary,
        listings=[*map(sale, [0, 10, 20, 20, 50]), sale(99, sold=False)],
    )
    assert collect_tuples(result, "*") == [
        ("varnholt", "W2", 1994, 6, 4, 10, 17.5, 20.0, 27.5, 50, 25.0)
    ]


def test_trailing_year_window_excludes_current_month(report):
    result = report(
        analytics.monthly_market_trend,
        listings=[sale(100, 336), sale(200, 335), sale(400)],
    )
    assert result.count() == 13
    assert collect_tuples(
        result.filter("end_month = '2026-06-01'"), "trailing_mean_price", "year_on_year"
    ) == [(300.0, 4.0)]


def test_zero_price_sale_counts_as_sold(report):
    result = report(
        analytics.sell_through_rollup,
        listings=[sale(0), sale(7, sold=False, make=" VARNHOLT")],
    )
    assert collect_tuples(result, "grouping_level", "sell_through", "turnover") == [
        (level, 0.5, 0) for level in range(8)
    ]


def test_model_years_are_weighted_by_smaller_transmission_count(report):
    sales = {
        (1990, "manual"): [20, 20, 20],
        (1990, "automatic"): [10, 10],
        (1992, "manual"): [9],
    }
    sales |= {(1991, "manual"): [50], (1991, "automatic"): [10]}
    rows = [
        sale(price, year=year, transmission=transmission)
        for (year, transmission), prices in sales.items()
        for price in prices
    ]
    assert collect_tuples(
        report(analytics.transmission_premium, listings=rows), "*"
    ) == [("varnholt", "W2", 2, 4, 3, 3.0)]


@pytest.mark.parametrize(("span", "expected"), [(999, []), (1000, [(1024.0, 400.0)])])
def test_depreciation_requires_mileage_span_of_at_least_1000(report, span, expected):
    rows = [
        *[sale(200, mileage=0)] * 3,
        *[sale(100, mileage=span)] * 2,
        sale(1, mileage=9000, tmu=True),
    ]
    result = report(analytics.mileage_depreciation, listings=rows)
    assert (
        collect_tuples(result, "round(1 / factor_per_10k, 6)", "mean_mileage")
        == expected
    )


def test_record_sales_breaks_ties_by_date_then_id(report):
    result = report(
        analytics.record_sales,
        listings=[*[sale(5)] * 10, sale(5, 1), sale(6), sale(9, sold=False)],
    )
    assert [row.id for row in result.orderBy("sale_rank").collect()] == [
        11,
        10,
        *range(8),
    ]


def test_odometer_rollback_is_measured_against_max_trusted_mileage(report):
    readings = [(50, False), (90, True), (50, False), (40, False), (45, False)]
    rows = [
        {"vin": " abc1234", "mileage": mileage, "tmu": tmu} for mileage, tmu in readings
    ] + [{"vin": "ABC123"}] * 2
    result = report(analytics.vehicle_history, listings=rows)
    assert collect_tuples(result, "appearance", "rollback") == list(
        enumerate([False, False, False, True, True], 1)
    )


def test_features_require_five_sales_and_are_deduplicated_per_sale(report):
    rows = [
        sale(10, listing_details_raw='["Roof  Rack", "roof rack", "Rare", " "]')
    ] * 4
    rows += [
        sale(10, listing_details_raw='{"highlighted_points": ["ROOF RACK"]}'),
        sale(70),
    ]
    assert collect_tuples(report(analytics.equipment_prices, listings=rows), "*") == [
        ("roof rack", 5, 1, 10.0, 0.5)
    ]


def test_rule_is_overruled_only_by_rule_for_different_model(report):
    rules = [
        (1, "Varnholt", "W2", "A"),
        (2, "Varnholt", "GT", "A"),
        (3, "Varnholt", "GT", "B"),
        (4, "X", "W2", "C"),
    ]
    result = report(
        operations.mapping_rule_usage, rules, listings=[{"model_raw": "W2 GT GT"}]
    )
    assert collect_tuples(result, "*") == [
        (1, 1, 1, 0, None),
        (2, 1, 0, 0, None),
        (3, 1, 0, 1, 1),
        (4, 0, 0, 0, None),
    ]


def test_unmapped_models_with_equal_counts_share_rank(report):
    rows = [{"model_raw": raw} for raw in ["A", " a", "b", "B", "c", " ", None, "W2"]]
    result = report(operations.unmapped_models, listings=rows)
    assert collect_tuples(result, "example_model", "rank_in_make") == [
        ("A", 1),
        ("b", 1),
        ("c", 3),
    ]


def test_single_missing_day_is_reported_as_gap(report):
    rows = [sale(0, 0), sale(0, 0), sale(0, 2), sale(0, 3), {"auction_end_date": None}]
    result = report(operations.coverage_gaps, discovered_listings=rows)
    assert collect_tuples(result, "*") == [("site1", MAY_31, MAY_31, 1, 1, 2)]


def test_same_month_in_different_year_sets_crosses_month(report):
    candidates = [
        sale(0),
        sale(0, -1),
        sale(0, 1),
        sale(0, 365),
        {"auction_end_date": None},
    ]
    result = report(
        operations.end_date_mismatches,
        discovered_listings=candidates,
        listings=[sale(0)] * 5,
    )
    assert collect_tuples(result, "day_shift", "crosses_month") == [
        (-1, False),
        (1, True),
        (365, True),
    ]


def test_funnel_months_and_backlog_days_begin_at_midnight_utc(report):
    timestamps = [
        june(1) - timedelta(microseconds=1),
        june(1),
        june(1, 23),
        datetime(2026, 7, 2, tzinfo=UTC),
    ]
    rows = [{"discovered_at": ts} for ts in timestamps] + [
        {"eligible": True},
        {"eligible": False},
    ]
    funnel = report(
        operations.discovery_funnel, discovered_listings=rows, listings=[{}]
    )
    columns = ["month(discovery_month)", "discovered", "loaded", "acceptance_rate"]
    assert collect_tuples(funnel, *columns) == [
        (5, 1, 1, None),
        (6, 4, 0, 0.5),
        (7, 1, 0, None),
    ]
    backlog = report(operations.queue_backlog, discovered_listings=rows)
    assert collect_tuples(backlog, "age_days", "waiting", "ahead") == [
        (-1, 1, 3),
        (30, 2, 1),
        (31, 1, 0),
    ]


@pytest.mark.parametrize(
    "query", [ingest.pending_candidates, loading.pending_documents]
)
def test_batch_is_limited_to_200_oldest_pending_rows(report, query):
    rows = [
        {"discovered_at": june(2), "created_at": june(2)},
        {"eligible": False, "processed": True},
        *[{}] * 201,
    ]
    result = report(query, discovered_listings=rows, raw_listing_html=rows)
    assert set(collect_tuples(result, "queue_pos", "id")) == {
        (position, position + 1) for position in range(1, 201)
    }


def test_audit_ignores_purged_document_but_flags_id_case_mismatch(report):
    tables = {
        "discovered_listings": [
            {"eligible": True, "ingested_at": june(2), "source_listing_id": "a"}
        ],
        "raw_listing_json": [{"processed": True, "source_listing_id": "A"}],
        "listings": [{"source_listing_id": "a"}],
    }
    findings = collect_tuples(
        report(operations.store_audit, **tables), "source_listing_id", "finding"
    )
    assert findings == [
        ("A", "document_without_candidate"),
        ("A", "processed_not_loaded"),
    ]
    states = collect_tuples(
        report(operations.listing_states, **tables),
        "source_listing_id",
        "eligible",
        "json_processed",
    )
    assert states == [("A", None, True), ("a", True, None)]


def test_decision_timestamp_ties_are_broken_by_highest_valid_id(report):
    outcomes = [(True, "fine"), (False, " rusty "), (False, "\u00a0")]
    decisions = [
        (decision_id, "site1", "0", *outcome, june(2))
        for decision_id, outcome in enumerate(outcomes)
    ]
    result = report(
        ingest.apply_decisions, decisions=decisions, discovered_listings=[{}]
    )
    assert collect_tuples(result, "decision_id", "eligibility_reason") == [
        (1, " rusty ")
    ]


def test_exports_and_profiles_count_bytes_and_distinguish_empty_from_null(report):
    rows = [
        sale(5, 1, vin="", model_raw="é", url="é"),
        sale(7, sold=False, model_raw=None, url=""),
    ]
    columns = ["month(end_month)", "sold_count", "price_sum", "null_vin", "model_bytes"]
    assert collect_tuples(report(runs.export_listings, listings=rows), *columns) == [
        (5, 1, 5, 0, 2),
        (6, 0, 7, 1, 0),
    ]
    assert collect_tuples(
        report(runs.create_store, listings=rows), "row_count", "waiting", "text_bytes"
    ) == [(2, 0, 4)]
