"""Compare reports on full datasets with the results of their reference SQL queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from lotledger.queries import analytics, ingest, loading, operations, runs
from lotledger.queries.workspace import reference_sql
from tests.helpers import assert_rows_equal

REPORTS = {
    "apply_decisions": ingest.apply_decisions,
    "comparable_sales": analytics.comparable_sales,
    "coverage_gaps": operations.coverage_gaps,
    "discovery_funnel": operations.discovery_funnel,
    "end_date_mismatches": operations.end_date_mismatches,
    "equipment_prices": analytics.equipment_prices,
    "export_manifest": runs.export_listings,
    "listing_states": operations.listing_states,
    "mapping_rule_usage": operations.mapping_rule_usage,
    "mileage_depreciation": analytics.mileage_depreciation,
    "model_price_summary": analytics.model_price_summary,
    "monthly_market_trend": analytics.monthly_market_trend,
    "pending_candidates": ingest.pending_candidates,
    "pending_documents": loading.pending_documents,
    "price_outliers": analytics.price_outliers,
    "queue_backlog": operations.queue_backlog,
    "record_sales": analytics.record_sales,
    "restored_documents": runs.restore_documents,
    "retracted_rows": runs.retract_rejected_listings,
    "sell_through_rollup": analytics.sell_through_rollup,
    "store_audit": operations.store_audit,
    "stored_table_profile": runs.create_store,
    "transmission_premium": analytics.transmission_premium,
    "unmapped_models": operations.unmapped_models,
    "vehicle_history": analytics.vehicle_history,
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_its_sql(spark, data_dir, database, name):
    expected = database.sql(reference_sql(name)).to_arrow_table()
    report_df = REPORTS[name](spark, data_dir)
    assert report_df.columns == expected.column_names
    assert_rows_equal(report_df, expected.to_pylist())


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize(
    "name", ["model_price_summary", "pending_candidates", "vehicle_history"]
)
def test_report_equals_its_sql_when_groups_span_many_blocks(
    spark, data_dir, database, name
):
    test_report_equals_its_sql(spark, data_dir, database, name)
