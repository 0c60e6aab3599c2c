"""Tests for the subspace join, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from lotledger.llm.embeddings import find_embedding_components
from tests.helpers import make_df
from tests.llm.corpus import (
    brute_force_components,
    collect_sorted,
    with_conflicting_columns,
)

DDL = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize("width, block_width", [(20, 8), (7, 2)])
def test_every_link_is_found_and_counted_once(spark, tiny_tiles, width, block_width):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(12, width))[
        np.append(np.zeros(80, int), rng.integers(0, 12, 160))
    ]
    vectors = (centres + rng.normal(0, 0.27, centres.shape)) * rng.uniform(
        0.1, 10, (len(centres), 1)
    )
    rows = [
        (vec_id, list(vector), vec_id % 2)
        for vec_id, vector in enumerate([*vectors, *vectors[:10]])
    ]

    def is_similar(left, right):
        return (
            left[2] == right[2]
            and np.dot(left[1], right[1]) / math.hypot(*left[1]) / math.hypot(*right[1])
            >= 0.93
        )

    expected = [
        (row[0], n_links, component_id, component_id == row[0])
        for row, (component_id, n_links) in zip(
            rows, brute_force_components(rows, is_similar)
        )
    ]
    result_df = find_embedding_components(
        make_df(spark, DDL, rows), label_column="label", block_width=block_width
    )
    assert sum(row[1] for row in expected) > 200
    assert collect_sorted(result_df) == sorted(expected, key=repr)


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    isolated += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    isolated += [(None, [1.0, 1.0], 1)]
    linked = [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1.1e-300], 1),
    ]
    result_df = find_embedding_components(
        with_conflicting_columns(make_df(spark, DDL, isolated + linked)),
        label_column="label",
    )
    expected = [(row[0], 0, row[0], True) for row in isolated] + [
        (row[0], 3, 30, row[0] == 30) for row in linked
    ]
    assert collect_sorted(result_df) == sorted(expected, key=repr)


def test_vector_is_replicated_once_per_block_of_its_label(spark, tiny_tiles, tile_rows):
    vectors_df = spark.range(120).selectExpr(
        "id AS vec_id", "transform(sequence(1, 64), n -> sin(id * n + n)) embedding"
    )
    find_embedding_components(vectors_df).collect()
    assert tile_rows == [120 * 10]
