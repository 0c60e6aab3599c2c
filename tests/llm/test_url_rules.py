"""Test URL rules against hand-computed results. All URLs are synthetic."""

import pytest

from lotledger.llm import url_rules
from tests.helpers import make_df
from tests.llm.corpus import collect_sorted, with_conflicting_columns
from tests.scans import filter_operators, get_executed_operators

RULE_DDL = "host string, path string, verdict string"
RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/en/1", "block"),
    ("a.example.org", "/en", "allow"),
    ("both.net", None, "allow"),
    ("both.net", "", "block"),
    (None, "/", "block"),
    ("", "", "block"),
    ("com", "/", "unknown"),
]
# Each case is (url, host, path, highest-precedence matching rule, verdict).
CASES = [
    (
        "https://WWW.Example.ORG/en/123?x=/#y",
        "www.example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("https://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
    (
        "https://a.example.org/en/1",
        "a.example.org",
        "/en/1",
        "a.example.org/en",
        "allow",
    ),
    ("https://example.org?/en/1", "example.org", "", None, "allow"),
    ("x://É.both.net#://org/", "É.both.net", "", "both.net", "block"),
    ("https://org.com/\n", "org.com", "/\n", None, "allow"),
    (
        f"https://{'a.' * 50_000}org/{'b/' * 50_000}",
        f"{'a.' * 50_000}org",
        f"/{'b/' * 50_000}",
        "org/",
        "allow",
    ),
    *[(url, "", "", None, "allow") for url in ("example.org/en/1", "", None, "://")],
]


@pytest.mark.parametrize("broadcast_bytes", [0, url_rules.MAX_BROADCAST_BYTES])
def test_matching_and_precedence_are_unaffected_by_hash_prefix_collisions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(url_rules, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            "url string, rule int, verdict int",
            [(case[0], 0, 0) for case in CASES * 2],
        )
    )
    for prefix_bytes in (url_rules.HASH_PREFIX_BYTES, 0):
        monkeypatch.setattr(url_rules, "HASH_PREFIX_BYTES", prefix_bytes)
        result_df = url_rules.apply_url_rules(
            pages_df, make_df(spark, RULE_DDL, RULES * 2)
        )
        assert collect_sorted(
            result_df, "url", "host", "path", "rule", "verdict"
        ) == sorted(CASES * 2, key=repr)


def test_small_rule_set_does_not_shuffle_pages(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    pages_df = make_df(spark, "url string", [case[:1] for case in CASES])
    operators = get_executed_operators(
        url_rules.apply_url_rules(pages_df, make_df(spark, RULE_DDL, RULES))
    )
    assert filter_operators(operators, "Join", "row") and not filter_operators(
        operators, "Exchange", "row"
    )


def test_empty_rule_set_uses_default_verdict(spark):
    pages_df = make_df(spark, "url string", [("https://example.org/",)])
    result_df = url_rules.apply_url_rules(
        pages_df, make_df(spark, RULE_DDL, []), default="block"
    )
    assert collect_sorted(result_df, "rule", "verdict") == [(None, "block")]
