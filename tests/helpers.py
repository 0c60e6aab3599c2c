"""Test helpers for reading, building and comparing small tables."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.schemas import Table
from lotledger.sources.store import Store
from tests.query_columns import QUERY_COLUMNS

_JSON_COLUMNS = ("listing_details_raw", "raw_json")


class Stopped(Exception):
    """Raised to simulate a process crash."""


def crash_before_publish(store: Store, commits: int) -> Store:
    """Reopen the store so that ``commits`` commits succeed and the next writes its files but crashes before publishing."""
    crashing_store = Store(store.spark, store.root)
    publish = crashing_store._publish
    last_version = crashing_store.version + commits

    def publish_or_crash(*manifest: object) -> None:
        if crashing_store.version == last_version:
            raise Stopped
        publish(*manifest)

    crashing_store._publish = publish_or_crash
    return crashing_store


class CrashAfterCommit(Store):
    """A store that crashes after committing a batch but before the query checkpoints it, forcing a replay."""

    def commit_once(self, *args):
        super().commit_once(*args)
        raise Stopped


def june(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2026, 6, day, hour, minute, tzinfo=UTC)


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl).toNullable())
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    return spark.createDataFrame(_arrow_table(ddl, rows))


def write_table(
    data_dir: Path, table: Table, rows: Iterable[dict | tuple], part: str = "part-0"
) -> None:
    """Add one Parquet part file to a table in ``data_dir``."""
    path = data_dir / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(table.ddl, rows), path / f"{part}.parquet")


def collect(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist(maps_as_pydicts="strict")
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as tuples, in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect(df.selectExpr(*columns))), key=repr
    )


def schema_string(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: Iterable[dict], ignore: Iterable[str] = ()
) -> None:
    """Assert that rows match in any order, comparing JSON by value and floats within a tolerance.

    ``expected`` must be non-empty, and all its columns must be present unless ``actual`` has exactly the output
    schema of a query, because the reference row model has more fields than any single query returns.
    """
    expected = list(expected)
    assert expected, "an empty expectation proves nothing"
    has_query_schema = (
        isinstance(actual, DataFrame)
        and schema_string(actual) in QUERY_COLUMNS.values()
    )
    actual = collect(actual) if isinstance(actual, DataFrame) else actual
    columns = [column for column in (actual or expected)[0] if column not in ignore]
    missing = expected[0].keys() - {*columns, *ignore}
    assert has_query_schema or not missing, f"missing columns {missing}"
    actual_rows = _normalize_rows(actual, columns)
    expected_rows = _normalize_rows(expected, columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            column: (left, right)
            for column, left, right in zip(columns, actual_row, expected_row)
            if not _values_equal(left, right)
        }
        assert (
            not mismatches
        ), f"(got, expected) {str(mismatches)[:900]} in {str(actual_row)[:300]}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_rows(rows: list[dict], columns: list[str]) -> list[list]:
    def normalize_value(row: dict, column: str) -> object:
        if column in _JSON_COLUMNS and row[column] is not None:
            return json.dumps(json.loads(row[column], parse_int=float), sort_keys=True)
        return (
            row[column].astimezone(UTC)
            if isinstance(row[column], datetime)
            else row[column]
        )

    normalized = [[normalize_value(row, column) for column in columns] for row in rows]
    return sorted(
        normalized,
        key=lambda row: [repr(item) for item in row if not isinstance(item, float)],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and isinstance(left, bool) == isinstance(right, bool)
