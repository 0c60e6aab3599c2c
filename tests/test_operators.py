"""Compare the generic operators with brute-force results on groups that span many blocks and tasks."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.operators.components import connected_components
from lotledger.operators.keyed import (
    assign_missing_ids,
    latest_per_key,
    updated_rows,
    upserted_rows,
)
from lotledger.operators.ordered import with_running_aggregates, take_first
from lotledger.operators.quantiles import describe_groups
from tests.helpers import assert_rows_equal, make_df, collect_tuples
from tests.scans import filter_operators, get_executed_operators

pytestmark = pytest.mark.usefixtures("tiny_blocks")


def _generate_skewed_rows(num_rows):
    rng = random.Random(7)
    keys = ["hot"] * 10 + list("abcdefghij")
    return [
        (rng.choice(keys), position, rng.choice([None, -3, 0, 5, 8]))
        for position in rng.sample(range(-200, 200), num_rows)
    ]


@pytest.mark.parametrize("order_type", ["int", "bigint"])
def test_running_aggregates_match_brute_force(spark, order_type):
    rows = [*_generate_skewed_rows(150), ("alone", 1, None)]
    expected = []
    for key, position, value in rows:
        group = sorted(
            (other_position, other_value)
            for other_key, other_position, other_value in rows
            if other_key == key
        )
        preceding = [pair for pair in group if pair[0] < position]
        non_null_values = [
            other_value for _, other_value in preceding if other_value is not None
        ]
        aggregates = {
            "total": sum(non_null_values),
            "peak": max(non_null_values, default=None),
            "size": len(group),
        }
        previous = dict(zip(["at", "value"], preceding[-1])) if preceding else None
        expected.append(
            {"key": key, "at": position, "value": value, "previous": previous}
            | aggregates
        )
    actual_df = with_running_aggregates(
        make_df(spark, f"key string, at {order_type}, value int", rows),
        ["key"],
        ["at"],
        sums={"total": "value"},
        maxima={"peak": "value"},
        previous=["value"],
        group_sums={"size": "1"},
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("count", [None, -1, 0, 7, 1000])
def test_take_first(spark, count):
    rows = _generate_skewed_rows(30)
    actual_df = take_first(
        make_df(spark, "key string, at int, value int", rows),
        ["key", "at"],
        count,
        "place",
    )
    expected = [
        (rank, *row[:2])
        for rank, row in enumerate(sorted(rows), 1)
        if count is None or rank <= count
    ]
    assert sorted(collect_tuples(actual_df, "place", "key", "at")) == expected


def test_quantiles_match_numpy(spark):
    rows = [
        (key, None if value is None else position % 17)
        for key, position, value in _generate_skewed_rows(200)
    ]
    rows += [("none", None), ("one", 4), ("wide", -(2**31)), ("wide", 2**31 - 1)]
    quantiles = {"q0": 0, "q30": 0.3, "q50": 0.5, "q100": 1}
    expected = []
    for key in {key for key, _ in rows}:
        values = [
            value for other_key, value in rows if other_key == key and value is not None
        ]
        group_quantiles = {
            name: float(np.quantile(values, q)) if values else None
            for name, q in quantiles.items()
        }
        expected.append({"key": key, "value_count": len(values)} | group_quantiles)
    actual_df = describe_groups(
        make_df(spark, "key string, value int", rows), ["key"], "value", quantiles
    )
    assert_rows_equal(actual_df.select("key", "value_count", *quantiles), expected)


def test_connected_components_resolves_long_randomized_chain(spark):
    chain = random.Random(3).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, neighbor) for neighbor in range(40, 60)],
        (7, 7),
        (2, 1),
        (1, 2),
    ]
    expected = {
        **dict.fromkeys(range(101, 200), 100),
        **dict.fromkeys(range(41, 60), 40),
        2: 1,
    }
    assert sorted(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    ) == sorted(expected.items())


def test_upsert_and_update_apply_latest_change_per_key(spark):
    stored_df = make_df(
        spark,
        "key string, at int, value string, born int",
        [("a", 5, "old", 1), ("b", 5, "old", 1)],
    )
    log_df = make_df(
        spark,
        "key string, at int, value string",
        [("a", 6, "x"), ("a", 7, None), ("b", 4, "x"), ("c", 1, "x")],
    )
    changes_df = latest_per_key(log_df, ["key"], ["at"])
    columns = ("key", "value", "born")
    upserted_df = upserted_rows(
        stored_df, changes_df, ["key"], on_insert={"born": F.lit(9)}
    )
    assert collect_tuples(upserted_df, *columns) == [
        ("a", None, 1),
        ("b", "x", 1),
        ("c", "x", 9),
    ]
    assert collect_tuples(updated_rows(stored_df, changes_df, ["key"]), *columns) == [
        ("a", None, 1),
        ("b", "x", 1),
    ]


def test_new_ids_are_unique_and_above_existing_max(spark):
    df = spark.range(50_000).selectExpr("id AS key", "IF(id % 5 = 0, id, NULL) AS id")
    actual_df = assign_missing_ids(df, ["key"], 50_000)
    count_exprs = ["count(DISTINCT id)", "count_if(id = key)", "count_if(id > 50000)"]
    assert collect_tuples(actual_df, *count_exprs) == [(50_000, 10_000, 40_000)]


def test_assign_missing_ids_evaluates_input_once(spark):
    df = spark.range(10).selectExpr("id AS key", "IF(id % 5 = 0, id, NULL) AS id")
    assert (
        len(
            filter_operators(
                get_executed_operators(assign_missing_ids(df, ["key"], 10)),
                "Range",
                "id",
            )
        )
        == 1
    )
