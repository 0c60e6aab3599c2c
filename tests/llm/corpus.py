"""Small test corpora and reference implementations for computing expected results. All texts are synthetic."""

from __future__ import annotations

import base64
import os
import random
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import queries
from tests.helpers import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "id row item key size weight score range place start host removed line_no found body first a.b".split()


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def texts(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding columns that conflict with internal names."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def run_reference_sql(data_dir: str | Path, name: str) -> list[tuple]:
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return conn.sql(queries.get_reference_sql(name)).fetchall()


def read_ranks(name: str) -> dict[bytes, int]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def brute_force_components(
    rows: Sequence[tuple], is_linked: Callable[[tuple, tuple], bool]
) -> list[tuple[int | None, int]]:
    """Return each row's connected component and link count by comparing all pairs. The first field is the row's ID."""
    components, link_counts = {row[0]: row[0] for row in rows}, [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(rows), 2):
        if None not in (left[0], right[0]) and is_linked(left, right):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted((components[left[0]], components[right[0]]))
            if low != high:
                components = {
                    node: low if label == high else label
                    for node, label in components.items()
                }
    return [(components[row[0]], count) for row, count in zip(rows, link_counts)]


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng: random.Random, text: str, edits: int, alphabet: str) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text
