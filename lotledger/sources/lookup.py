"""Two-phase key lookup: locate rows by scanning narrow columns, then read only the files that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotledger.schemas import Table
from lotledger.sources.pruning import FILE_COLUMN
from lotledger.sources.scratch import stage
from lotledger.sources.store import Store


def stage_row_locations(table: Table, located_df: DataFrame) -> DataFrame:
    """Stage the keys, partition values and file paths of rows from :meth:`Store.locate` for a later lookup."""
    return stage(located_df.select(*table.key, *table.partition_names, FILE_COLUMN))


def lookup_rows(store: Store, table: Table, batch_df: DataFrame) -> DataFrame:
    """Return the full rows for a staged ``batch_df`` of keys or of locations from :func:`stage_row_locations`.

    Keys are first located within their buckets using Bloom filters and the min/max statistics of sorted pages.
    Regardless of key count or table layout, large values are read only from files that contain a requested row.
    """
    if FILE_COLUMN not in batch_df.columns:
        batch_df = stage_row_locations(table, store.locate(table, batch_df))
    return store.locate(table, batch_df).select(*table.columns)
