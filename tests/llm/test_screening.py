"""Test that the Bloom filter has no false negatives at any load and few false positives within its capacity."""

import pytest

from lotledger.llm import screening
from tests.helpers import make_df
from tests.scans import filter_operators, get_executed_operators


@pytest.mark.parametrize(
    ("words", "most_strays"), [(1, 19_000), (256, 400), (2**20, 0)]
)
def test_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_strays
):
    monkeypatch.setattr(screening, "SCREEN_WORDS", words)
    splits = screening.split_by_bloom_filter(
        spark.range(-10_000, 10_000), spark.range(-10_000, 10_000, 20)
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(-10_000, 10_000))
    assert (
        set(candidate_ids) >= set(range(-10_000, 10_000, 20))
        and len(candidate_ids) - 1000 <= most_strays
    )


def test_handles_null_duplicate_and_empty_ids(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = make_df(
        spark,
        "id bigint, text string",
        [(None, "a"), (2**63 - 1, "b"), (2**63 - 1, None)],
    )
    for ids_df, expected_counts in ((df, [2, 1]), (df.limit(0), [0, 3])):
        splits = screening.split_by_bloom_filter(df, ids_df)
        assert [split_df.count() for split_df in splits] == expected_counts and all(
            split_df.columns == df.columns for split_df in splits
        )
        assert not any(
            filter_operators(get_executed_operators(split_df), "Exchange", "text")
            for split_df in splits
        )
