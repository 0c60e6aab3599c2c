"""Initialize a store and import rows from external sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.jobs.run import Run
from lotledger.operators.keyed import assign_missing_ids
from lotledger.operators.layout import union_all
from lotledger.schemas import STORED_TABLES, Table
from lotledger.sources.store import Store, Write


class DuplicateKeyError(ValueError):
    """Raised when an import would duplicate a listing key or id. No rows are imported."""


def import_rows(store: Store, tables: Mapping[Table, DataFrame], run: Run) -> None:
    """Create the four tables if they do not exist, and insert the given rows atomically.

    Missing columns get their defaults: a new id, false for tmu and processed, the run time for
    required timestamps, otherwise null. A row whose key already exists with the same id is
    skipped. Any other duplicate key or id, or any constraint violation, aborts the import.
    """
    store.create(STORED_TABLES)
    filled_rows = {
        table: _with_defaults(store, table, df, run) for table, df in tables.items()
    }
    new_rows = {
        table: _exclude_existing_rows(store, table, df)
        for table, df in filled_rows.items()
    }
    duplicates = union_all(
        _find_duplicate_keys(table, df.unionByName(store.read(table)))
        for table, df in new_rows.items()
    )
    if duplicate := duplicates.first():
        raise DuplicateKeyError(
            f"{duplicate.table_name} would hold {duplicate.value} twice"
        )
    store.commit([Write(table, df) for table, df in new_rows.items()])


def _with_defaults(store: Store, table: Table, df: DataFrame, run: Run) -> DataFrame:
    default_exprs = {
        "CURRENT_TIMESTAMP": run.time,
        "FALSE": F.lit(False),
        None: F.lit(None),
    }
    missing_fields = [field for field in table.schema if field.name not in df.columns]
    defaults = {
        field.name: default_exprs[table.defaults.get(field.name)].cast(field.dataType)
        for field in missing_fields
    }
    filled_rows = df.withColumns(defaults).selectExpr(*table.columns)
    return (
        assign_missing_ids(filled_rows, table.key, store.highest_id(table))
        if "id" in defaults
        else filled_rows
    )


def _exclude_existing_rows(store: Store, table: Table, df: DataFrame) -> DataFrame:
    return df.join(store.read(table), ["id", *table.key], "left_anti")


def _find_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return duplicate ids and keys as JSON."""
    key_values_expr = (
        f"array(to_json(struct(id)), to_json(struct({', '.join(table.key)})))"
    )
    key_counts = (
        df.selectExpr(f"explode({key_values_expr}) AS value").groupBy("value").count()
    )
    return key_counts.filter("count > 1").selectExpr(
        f"'{table.name}' AS table_name", "value"
    )
