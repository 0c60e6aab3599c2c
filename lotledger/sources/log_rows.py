"""Late materialization for Parquet logs: filter on narrow columns, then load bodies only for the selected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotledger.sources.pruning import FILE_COLUMN, batch_predicate, with_source_file

_ROW_HASH_SQL = "xxhash64(_metadata.file_path, _metadata.row_index)"


def with_row_locations(log: DataFrame) -> DataFrame:
    """Replace ``body`` with ``place``, a struct of the file path and a hash of the path and row index.

    ``log`` must be read directly from files.
    """
    return log.selectExpr(
        "* EXCEPT (body)",
        f"struct(_metadata.file_path AS file, {_ROW_HASH_SQL} AS row) AS place",
    )


def with_documents(selected_df: DataFrame, log: DataFrame, id_column: str) -> DataFrame:
    """Join staged rows back to the log to add the body at their ``place`` as ``document``.

    Their attempt_id corresponds to the log's ``id_column``. Only referenced files are opened, and row groups are
    pruned by ID. If ``selected_df`` is too large to broadcast, Spark applies a runtime Bloom filter on the row
    locations before the shuffle, provided that ``selected_df`` has a filter.
    """
    pruned_log = with_source_file(log).filter(
        batch_predicate(
            selected_df, {FILE_COLUMN: "place.file", id_column: "attempt_id"}
        )
    )
    bodies = pruned_log.selectExpr(
        f"{_ROW_HASH_SQL} AS row", f"{id_column} AS attempt_id", "body AS document"
    )
    return bodies.join(
        selected_df.selectExpr("* EXCEPT (place)", "place.row"), ["row", "attempt_id"]
    ).drop("row")
