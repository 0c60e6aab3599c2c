"""Tests for scalar column expressions. All inputs, including malformed ones, are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from lotledger.functions import dates, text, urls, variant, vehicles
from lotledger.functions.rules import first_failure_message, offending_value_rule
from tests.helpers import make_df, june


def _with_json_input(function, **options):
    return lambda column: function(variant.parse_json(column), **options)


CASES = {
    "fold": (
        text.fold,
        {
            " Alta\u00a0\tVERRANE\n": "alta verrane",
            "ÉCLAVIER": "éclavier",
            " ": "",
            None: None,
        },
    ),
    "strip": (text.strip, {"\u00a0 a  b\u3000": "a  b", "車": "車"}),
    "whole token": (
        lambda column: text.delimit_tokens(column).contains(
            text.delimit_tokens(F.lit("RX-7"))
        ),
        {
            "rx-7": True,
            "(RX-7)": True,
            "FD_RX-7/R1": True,
            "éRX-7é": True,
            "RX-70": False,
            "CRX-7": False,
            "RX 7": False,
        },
    ),
    "written date": (
        dates.written_date,
        {
            "2026-04-20T23:30:00-07:00": date(2026, 4, 20),
            "2026-04-20T00:30:00.5+14:00": date(2026, 4, 20),
            "20260420T2330Z": date(2026, 4, 20),
            "2026-W17-1": date(2026, 4, 20),
            "2026W535T10:00": date(2027, 1, 1),
            "2025-W53-1": None,
            "2026-04-31": None,
            "2026-04-20 later": None,
            "2026-04": None,
        },
    ),
    "epoch date in a zone": (
        lambda column: dates.epoch_to_date(
            column.cast("bigint"), "America/Los_Angeles"
        ),
        {
            "0": date(1969, 12, 31),
            "28800": date(1970, 1, 1),
            "9223372036854775807": None,
        },
    ),
    "strict json": (
        variant.is_json,
        {
            "null": True,
            ' {"a": 1, "a": 2} ': True,
            "1 2": False,
            "1, 2": False,
            "{}]": False,
            "": False,
            None: False,
        },
    ),
    "whole value": (
        _with_json_input(variant.as_whole),
        {
            "2.5": 2,
            "3.5": 4,
            "1e3": 1000,
            '" -7 "': -7,
            '"7.0"': None,
            "true": None,
            str(2**63): None,
        },
    ),
    "label": (
        _with_json_input(variant.as_label),
        {'" a"': " a", "12": "12", "12.0": None, "null": None, "[]": None},
    ),
    "path": (
        lambda column: urls.resolve_link_path(column, "a.example"),
        {
            "HTTP://A.example/x/Y?z": "x/Y",
            "x/./y/../z/": "x/z/",
            "//www.a.example/x": "",
            "https://a.example:1/x": "",
        },
    ),
    "query values": (
        lambda column: urls.get_parameter_values(
            urls.parse_query_parameters(column), "k"
        ),
        {"/?k=1&k=&%6B=a+b%2B%": ["1", "a b+%"], "/#?k=1": [], "/?kk=1&k": []},
    ),
    "mileage": (
        lambda column: vehicles.extract_mileage(column, "miles"),
        {
            "48,200 miles": 48200,
            "57k miles": 57000,
            "12.5k miles": 5000,
            "1 mile": None,
            "80k kilometers": None,
        },
    ),
    "slug year": (
        vehicles.slug_year,
        {"1994-a": 1994, "1994": 1994, "1994a": None, "a-1994": None, "": None},
    ),
    "vin key": (
        vehicles.vin_key,
        {" ab12345 ": "AB12345", "AB1234": None, "AB1234 5": None, "N/A": None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = CASES[name]
    input_df = make_df(
        spark, "given string", [(value,) for value in expected]
    ).repartition(1)
    assert (
        dict(input_df.select("given", function(input_df["given"])).collect())
        == expected
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps_df = make_df(spark, "at timestamp", [(june(2, 0, 30),)])
    assert timestamps_df.select(dates.to_utc_date("at")).first()[0] == date(2026, 6, 2)


def test_reports_first_failing_rule_and_ignores_null_conditions(spark):
    df = make_df(
        spark, "n int, word string", [(-1, "x"), (1, "x"), (20, None), (None, None)]
    )
    reason = first_failure_message(
        ("n < 0", "negative"),
        offending_value_rule("bad word: ", "word"),
        (df["n"] > 9, "large"),
    )
    assert [row[0] for row in df.select(reason).collect()] == [
        "negative",
        "bad word: x",
        "large",
        None,
    ]
