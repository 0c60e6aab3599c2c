"""Test physical plan properties that matter only at scale and are not visible in results on small datasets."""

from __future__ import annotations

import re

import pytest

from lotledger.operators.keyed import (
    aggregate,
    join_group_aggregates,
    filter_to_batch_range,
)
from lotledger.plans.queues import TRANSFORM_QUEUE
from lotledger.queries import analytics, loading, operations
from lotledger.queries.workspace import Workspace
from lotledger.reports.crawl import frequent_urls
from lotledger.schemas import LISTING_KEY, LISTINGS, RAW_LISTING_HTML, Table
from lotledger.session import RUNTIME_DEFAULTS
from lotledger.sites import SITE1
from lotledger.sources.store import Write
from tests.helpers import collect_tuples


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("query", [operations.listing_drift])
def test_page_parsing_udf_runs_once_with_downstream_filter(
    spark, folder, explain, query
):
    result_df = query(spark, folder)
    plan = explain(result_df.dropna())
    assert (
        count_operators(plan, "ArrowEvalPython"),
        count_operators(plan, "BatchEvalPython"),
    ) == (1, 0)


def test_audit_prunes_document_columns_and_shuffles_once(spark, folder, explain):
    plan = explain(operations.store_audit(spark, folder))
    assert not re.search(r"ReadSchema:.*(raw_html|raw_json|listing_details_raw)", plan)
    assert count_operators(plan, "Exchange") == 1


def test_top_n_queries_avoid_full_sort(spark, folder, explain):
    assert (
        count_operators(
            explain(loading.pending_documents(spark, folder)), "TakeOrderedAndProject"
        )
        == 2
    )
    assert re.search(
        r"row_number\(\), 10, Partial", explain(analytics.record_sales(spark, folder))
    )


def test_queue_filter_is_pushed_down_after_table_update(spark, folder, explain):
    store = Workspace(spark, folder).store
    store.commit([Write(RAW_LISTING_HTML, store.read(RAW_LISTING_HTML).limit(1))])
    plan = explain(TRANSFORM_QUEUE.batch(SITE1, store.read(RAW_LISTING_HTML)))
    filters = re.findall(r"PushedFilters: (.*)\nReadSchema:.*raw_html", plan)
    assert filters and all(
        "Not(EqualTo(processed,true))" in pushed for pushed in filters
    )


def test_small_batch_lookup_does_not_shuffle_table(spark, folder, explain):
    store = Workspace(spark, folder).store
    batch_df = spark.sql("VALUES ('site1', 'a')").toDF(*LISTING_KEY)
    assert (
        count_operators(explain(store.read(LISTINGS, matching=batch_df)), "Exchange")
        == 0
    )


def test_batch_range_filter_is_pushed_down_to_all_state_table_scans(
    spark, store, explain
):
    table = Table("visits", "visit_id bigint", key=["visit_id"])
    for start in (0, 100):
        store.commit([Write(table, spark.range(start, start + 100).toDF("visit_id"))])
    batch_df = spark.range(150, 160).toDF("visit_id")
    plan = explain(
        filter_to_batch_range(
            store.read(table, matching=batch_df), batch_df, "visit_id"
        )
    )
    filters = re.findall("PushedFilters: (.*)", plan)
    assert len(filters) == 3 and all(
        "GreaterThanOrEqual(visit_id,150)" in pushed for pushed in filters
    )


def test_runtime_defaults_apply_without_overriding_caller_config(spark, folder):
    session = spark.newSession()
    overridden_key, *default_keys = RUNTIME_DEFAULTS
    session.conf.set(overridden_key, "false")
    Workspace(session, folder)
    assert session.conf.get(overridden_key) == "false"
    assert all(session.conf.get(key) == RUNTIME_DEFAULTS[key] for key in default_keys)


def test_join_group_aggregates_uses_skew_join_with_broadcast_disabled(
    spark, explain, set_conf
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_group_aggregates(
        skewed_df, aggregate(skewed_df, ["key"], "count(*) AS size"), ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in explain(joined_df)


def test_finds_frequent_urls_when_cardinality_exceeds_sketch_capacity(spark):
    url_expr = """CASE WHEN id % 3 = 1 THEN 'a?' || id WHEN id % 198 = 0 THEN 'b#x' WHEN id % 450 = 2 THEN 'c'
                  ELSE 'x' || id END"""
    url_counts = collect_tuples(
        frequent_urls(spark.range(0, 198_000, 1, 8).selectExpr(f"{url_expr} AS url")),
        "address",
        "responses",
    )
    assert dict(url_counts) == pytest.approx({"a": 66_000, "b": 1000}, abs=240)
